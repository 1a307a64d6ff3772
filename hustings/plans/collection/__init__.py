"""Incremental post collection: request planning, response ingestion and gap detection."""
