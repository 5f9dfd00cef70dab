"""Population: the national statistics table, its revisions and derived metrics."""
