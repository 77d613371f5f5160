"""Evaluate logged predictions against game outcomes."""
