"""DataFrame -> DataFrame operators. Each returns a lazy plan; none collects row-level data."""
