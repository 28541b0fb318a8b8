"""DataFrame transformations that rely on the column naming convention but not on specific tables or paths."""
