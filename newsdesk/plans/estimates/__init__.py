"""Queries with approximate results: sketches, predictions and topic models."""
