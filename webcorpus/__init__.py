"""Spark data processing jobs for a recurring web crawl."""

__version__ = "0.1.0"
