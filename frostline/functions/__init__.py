"""Column expressions shared by the operators: record layout, validity rules, arithmetic."""
