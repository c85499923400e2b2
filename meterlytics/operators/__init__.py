"""Lazy DataFrame operators for meter data."""
