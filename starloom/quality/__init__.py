"""Data quality checks that report source defects and the records a load excludes."""
