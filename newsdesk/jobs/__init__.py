"""Entry points that modify stored data. Each is safe to rerun after a failed or successful run."""
