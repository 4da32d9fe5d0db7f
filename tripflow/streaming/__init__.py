"""Structured Streaming jobs over the trip log and the landed feed files."""
