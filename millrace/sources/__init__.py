"""Data sources: declared tables, files, HTTP APIs, databases and the object store."""
