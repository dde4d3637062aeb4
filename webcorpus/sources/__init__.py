"""Data I/O: declared schemas, raw files, versioned tables and the dataset layout."""
