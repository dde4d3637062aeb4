"""Structured Streaming jobs over monitor events and crawl results."""
