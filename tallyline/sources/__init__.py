"""Explicit input table schemas, and readers for files, databases and streams."""
