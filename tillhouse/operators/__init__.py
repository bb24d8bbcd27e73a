"""Domain-agnostic DataFrame operators for deduplication, merges, joins, ranking and graph algorithms."""
