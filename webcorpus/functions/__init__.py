"""Column expressions: URLs, HTML, JSON, text, tags and time."""
