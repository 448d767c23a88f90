"""Structured Streaming ingest of landed batches and of arriving report files."""
