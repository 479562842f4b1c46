"""Generic DataFrame operators: ordered per-key work, windows, ranking, joins."""
