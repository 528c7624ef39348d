"""Structured Streaming ingestion of landed deliveries and the landing audit."""
