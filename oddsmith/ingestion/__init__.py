"""Parse raw API responses into typed rows and run data quality checks on them."""
