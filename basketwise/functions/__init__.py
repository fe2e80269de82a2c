"""Shared utilities: column expressions, ranking, reporting and numeric helpers."""
