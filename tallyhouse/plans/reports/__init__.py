"""Self-service reports and their presentation."""
