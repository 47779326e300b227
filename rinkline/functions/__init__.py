"""Column expressions. Nothing here reads a table or starts a job."""
