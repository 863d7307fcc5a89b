"""Structured Streaming jobs. All keep late data and restart without data loss or duplicates."""
