"""Lightweight imputation and prediction models for the archive, each evaluated on held-out data."""
