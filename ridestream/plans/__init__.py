"""The questions about the fleet, each a function from trip DataFrames to a result."""
