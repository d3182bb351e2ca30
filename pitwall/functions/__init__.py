"""Column expressions: each function maps columns to a column and starts no job."""
