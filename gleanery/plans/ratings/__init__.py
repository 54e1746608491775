"""Movie and product ratings from raw rating files."""
