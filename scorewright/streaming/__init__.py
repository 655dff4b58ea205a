"""Structured Streaming jobs that keep scores, labels and monitors up to date."""
