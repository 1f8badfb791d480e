"""Structured Streaming versions of ingest, dashboard and conversation state."""
