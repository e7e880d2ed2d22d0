"""Business segment and maintenance reports."""
