"""Structured Streaming jobs. Each starts a query that resumes from its checkpoint."""
