"""Employment periods, full-time equivalents and staff cost."""
