"""Data sources and storage: source files, input tables and the warehouse."""
