"""Data quality checks, reconciliations and tools for maintaining reference data."""
