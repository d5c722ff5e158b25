"""Jobs: the bronze and silver runs, loads, and the table-level queries."""
