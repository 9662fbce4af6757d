"""Structured Streaming pipelines over the movie, review, rating and request streams."""
