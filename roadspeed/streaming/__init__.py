"""Structured Streaming jobs over the message log and endpoint polls."""
