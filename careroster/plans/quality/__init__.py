"""Data quality checks for export and lookup table issues that would cause screening errors."""
