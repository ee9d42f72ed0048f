"""Ad-hoc SQL over the tables, with the library's formulas callable as SQL functions."""
