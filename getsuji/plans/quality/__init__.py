"""Data quality checks for files, loads, labels and totals."""
