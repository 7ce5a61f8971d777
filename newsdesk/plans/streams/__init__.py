"""Queries that backfill a streaming job from a table and read its output."""
