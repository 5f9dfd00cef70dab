"""Construction jobs: completed dwellings, from yearly record batches and a historical series."""
