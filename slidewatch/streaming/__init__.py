"""Structured Streaming ingest and monitors over archived fetch and reply logs."""
