"""Structured Streaming jobs that process tables incrementally as their files arrive."""
