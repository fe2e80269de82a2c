"""Tests for the basketwise library."""
