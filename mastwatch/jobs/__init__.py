"""Batch jobs that write tables and channels into an output folder."""
