"""Fraud triage on Spark: prioritize transactions for manual review under a fixed budget."""

__version__ = "0.1.0"
