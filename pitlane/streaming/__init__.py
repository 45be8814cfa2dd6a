"""Structured Streaming ingest of dated drop folders."""
