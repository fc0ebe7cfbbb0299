"""Structured Streaming versions of the ingest, premium, route and alert jobs."""
