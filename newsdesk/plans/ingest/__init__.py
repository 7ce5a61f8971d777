"""Queries on deliveries, manifests and ingestion state."""
