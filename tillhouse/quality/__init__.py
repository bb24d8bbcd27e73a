"""Data quality checks for the warehouse and its sources, and the release process they gate."""
