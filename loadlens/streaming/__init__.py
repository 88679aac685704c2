"""Structured Streaming ingest that applies arriving fetches to landed tables and survives restarts."""
