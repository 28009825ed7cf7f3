"""Structured Streaming ingestion of the landing feed."""
