"""Reading source tables and writing, merging and backfilling target tables."""
