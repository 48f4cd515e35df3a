"""Structured Streaming jobs over the stock-observation log."""
