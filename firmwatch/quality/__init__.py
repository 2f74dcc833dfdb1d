"""Data quality checks for the source files and the silent effects of report rules on them."""
