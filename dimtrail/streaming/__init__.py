"""Structured Streaming jobs over the review feed and the snapshot landing."""
