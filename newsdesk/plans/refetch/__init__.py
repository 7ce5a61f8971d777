"""Queries that process refetched periods."""
