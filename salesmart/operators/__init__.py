"""Reusable DataFrame operators: ordered numbering, deduplication, joins, key checks, sampling."""
