"""Low-level Spark column expressions and executor-side array operations."""
