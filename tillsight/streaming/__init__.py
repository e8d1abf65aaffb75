"""Structured Streaming jobs over landed reader lines and tracker frames."""
