"""Statistical profiling of car test data."""
