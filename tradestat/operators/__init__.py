"""Reusable DataFrame operators: exact sums and means, per-group winners,
exact and approximate quantiles, heavy hitters, iterative trimming,
deduplication, revision merging and sampling."""
