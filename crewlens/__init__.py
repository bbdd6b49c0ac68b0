"""crewlens: crowd-work operations analytics as plain Spark DataFrame jobs.

Status logs, invoices, logins and IP reputation feeds go in; recruiting funnels,
activation timelines, payment summaries, fraud signals, dimension tables and
data-quality reports come out.  Every job is a function of DataFrames built from
Spark's own expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
