"""Readers for tables and for input files from merchants, carriers and brokers."""
