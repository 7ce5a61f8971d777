"""Queries that load raw files into the monthly store and the articles table."""
