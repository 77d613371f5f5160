"""Loaders that parse landed feed responses into table rows and quarantine invalid records."""
