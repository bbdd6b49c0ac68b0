"""Preparing text for language-model training: filtering, linking, packing and archiving.

Nothing outside this package imports it; each module holds one operator over
Spark DataFrames, and ``jobs`` applies them to a folder of source tables.
"""
