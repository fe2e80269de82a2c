"""Readers and writers for input tables, chunk files, JSON lists, submissions and job outputs."""
