"""Output table definitions and writers."""
