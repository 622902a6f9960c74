"""Structured Streaming jobs that keep price results current as files arrive."""
