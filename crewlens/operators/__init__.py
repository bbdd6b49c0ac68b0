"""Reusable table operators, data-quality checks and graph operators."""
