"""Batch and streaming analytics for station-to-station trip data, built on PySpark."""

__version__ = "0.1.0"
