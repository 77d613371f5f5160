"""Column expressions for JSON, dates and probabilities."""
