"""Readers for the question tables, stop-word lists, CSV exports and run logs."""
