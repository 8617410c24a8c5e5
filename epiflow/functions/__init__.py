"""Column expressions shared by the operators (parsing, units, cities)."""
