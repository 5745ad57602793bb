"""Structured Streaming jobs over the quote feed and arriving card sets."""
