"""Structured Streaming jobs over the shipment change feed and carrier files."""
