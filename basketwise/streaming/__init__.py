"""Structured Streaming jobs that update the recommender's tables as chunks arrive."""
