"""Data quality checks for the sources and the ledger, and data profiles for auditors."""
