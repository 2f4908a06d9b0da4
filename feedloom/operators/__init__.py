"""Reusable DataFrame operators: counting, dimensions, joins, matching, graphs, sketches."""
