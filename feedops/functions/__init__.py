"""Column expressions for logic shared across jobs, implemented with built-in Spark functions only."""
