"""Queries for null handling, date parsing and deduplication."""
