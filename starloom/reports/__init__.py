"""Reports built on the star schema. Each order line is counted exactly once."""
