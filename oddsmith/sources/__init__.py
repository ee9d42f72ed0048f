"""I/O for input tables, the date-partitioned data lake, stored tables, documents and databases."""
