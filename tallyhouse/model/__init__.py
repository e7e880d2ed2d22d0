"""Reporting model for a property company: tables, measures, segments and financial statements."""

from tallyhouse.model.tables import CALENDAR, Model, PublishedModel, Source, open_model

__all__ = ["CALENDAR", "Model", "PublishedModel", "Source", "open_model"]
