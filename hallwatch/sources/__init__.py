"""Schema definitions, readers and writers for extracts, exports and stored tables."""
