"""Column builders: pure expressions over one row, no jobs."""
