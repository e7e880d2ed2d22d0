"""Metrics per property, district and square metre."""
