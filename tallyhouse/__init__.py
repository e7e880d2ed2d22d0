"""Ledger and workforce analytics for a property company, on Apache Spark."""

__version__ = "0.1.0"
