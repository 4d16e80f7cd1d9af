"""Mastwatch: batch and streaming analytics for base-station sensor alarms, on PySpark."""

__version__ = "0.1.0"
