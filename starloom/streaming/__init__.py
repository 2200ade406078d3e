"""Continuous ingest of the sales feed with Structured Streaming."""
