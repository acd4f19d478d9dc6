"""Multi-step jobs that modify a warehouse: loads, merges and repairs."""
