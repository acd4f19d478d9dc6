"""Data sources and sinks: landing areas, warehouses and scratch directories."""
