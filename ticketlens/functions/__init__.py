"""Column expressions shared by the operators: cleaning rules, number parsing, display texts."""
