"""Structured Streaming jobs of the live layer."""
