"""Test helpers: small tables, comparisons and naive reference implementations of the jobs."""
