"""Shared helpers: column references, missing values, exact quantiles,
global ordering, seeded hashing, distributions and small linear algebra."""
