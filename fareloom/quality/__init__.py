"""Data quality checks that report input problems and which records the cleanup job drops or retains."""
