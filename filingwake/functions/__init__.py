"""Column expressions. Each takes and returns `Column` values without triggering a Spark job."""
