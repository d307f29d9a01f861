"""Readers and writers for tables, files, the data lake, databases, paginated APIs and the event bus."""
