"""Constraint checks, reconciliations and status reports on the stored tables."""
