"""Readers and writers for tables, files, models and run logs."""
