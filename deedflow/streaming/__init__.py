"""Structured Streaming jobs. All jobs accept late data and restart without losing or duplicating rows."""
