"""Ingest landed CSV deliveries without dropping records, creating spurious ones or failing on malformed input."""
