"""Column expressions and SQL fragments. Nothing here triggers a Spark job."""
