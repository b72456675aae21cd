"""Outage analytics for electricity distribution networks, on PySpark."""

__version__ = "0.1.0"
