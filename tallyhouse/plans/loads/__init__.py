"""Jobs that load, export and update stored tables."""
