"""Column expressions shared by the operators: text cleaning, dates and rules."""
