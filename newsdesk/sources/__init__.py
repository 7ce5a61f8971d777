"""Readers, writers and persisted state. Paths can be any URI that Spark can access."""
