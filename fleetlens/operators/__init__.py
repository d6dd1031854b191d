"""Reusable DataFrame operators: keyed aggregates, ordered folds, exact percentiles, joins, graphs."""
