"""Readers and writers for tables, CSV uploads, JSON messages and message channels."""
