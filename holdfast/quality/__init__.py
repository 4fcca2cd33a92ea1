"""Input data quality checks and cleaning audit reports."""
