"""Data sources and sinks: landing zone files, tables, exports and scratch space."""
