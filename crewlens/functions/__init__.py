"""Column expressions shared by the jobs: dates, keys, numbers and URL text."""
