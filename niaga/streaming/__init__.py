"""Streaming jobs that keep milestone, overlay and hourly tables current."""
