"""Text corpus preparation for model training: extraction, filtering, deduplication, mixing and archiving.

Operators take DataFrames and read only the columns listed in their docstrings, so extra input columns never cause
name collisions. Nothing else in the library depends on this subpackage.
"""
