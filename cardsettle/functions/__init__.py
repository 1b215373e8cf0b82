"""Column expressions shared by the statement jobs."""
