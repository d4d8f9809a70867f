"""Table-level operators: rule application, deduplication, scalar-subquery filters, joins."""
