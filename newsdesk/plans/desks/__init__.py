"""Queries on article volume, length and placement by news desk."""
