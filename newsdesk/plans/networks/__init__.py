"""Queries on how articles are linked by keywords, authors and URLs."""
