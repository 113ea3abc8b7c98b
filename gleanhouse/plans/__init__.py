"""Business logic as DataFrame transformations. Nothing in this package writes to a table."""
