"""Readers and writers for the stored tables, CSV exports and reports."""
