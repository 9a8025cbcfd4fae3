"""Reusable DataFrame operators: relational, profiling, sampling, features, statistics,
evaluation and training."""
