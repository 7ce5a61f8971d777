"""Queries on headline words."""
