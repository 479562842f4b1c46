"""Column-level building blocks: grid cells, money in cents, event time."""
