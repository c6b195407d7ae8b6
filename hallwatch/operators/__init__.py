"""Generic DataFrame transformations, parameterized by column name and free of exam-specific logic."""
