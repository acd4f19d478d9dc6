"""Row-level functions that take and return column expressions."""
