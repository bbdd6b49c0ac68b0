"""Structured Streaming jobs: hourly login counts, IP reputation upserts and
current account status, each checkpointed so a restart neither loses nor
double-counts rows."""
