"""Spark analytics for electric-vehicle charging fleets, based on OCPP 1.6 logs."""

__version__ = "0.1.0"
