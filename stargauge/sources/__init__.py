"""I/O for input tables, text files, scratch storage and versioned tables."""
