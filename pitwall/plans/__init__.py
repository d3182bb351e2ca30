"""Batch jobs and reports: pure DataFrame transformations, and the jobs that write their results."""
