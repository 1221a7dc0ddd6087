"""Generic DataFrame operators: they take column names and rules as arguments."""
