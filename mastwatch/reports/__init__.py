"""Batch analyses of alarms and stored results, implemented as DataFrame transformations."""
