"""Structured Streaming forms of the auction and order jobs."""
