"""Batch jobs: each reads tables, applies a plan, commits the changes and reports counts."""
