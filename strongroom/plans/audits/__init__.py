"""Data quality checks for the source extracts and the loaded vault."""
