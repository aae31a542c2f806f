"""Tests for the corpus operators. All texts, insults, hosts and credentials are synthetic."""
