"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take and return DataFrames. They select only the columns they need, so extra input
columns never cause name collisions. `jobs` applies them to the tables in a data directory.
"""
