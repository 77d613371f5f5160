"""Structured Streaming jobs that update the tables as new files arrive."""
