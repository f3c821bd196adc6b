"""Structured Streaming upserts of the raw tables."""
