"""Taxi trip analytics on Spark: from raw files to cleaned trips, cell-hour aggregates, dashboards and models."""

__version__ = "0.1.0"
