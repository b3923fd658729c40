"""Structured Streaming jobs. Every ``start_*`` function returns the running query and resumes from its checkpoint."""
