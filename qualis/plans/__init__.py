"""Whole jobs over a table folder; each returns a DataFrame."""
