"""Structured Streaming versions of the ingest, labelling and totals jobs."""
