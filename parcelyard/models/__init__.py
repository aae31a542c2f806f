"""Spark ML models trained on historical orders and shipping labels."""
