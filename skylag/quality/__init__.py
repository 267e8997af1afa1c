"""Data quality checks for flight records and their lookup codes."""
