"""Column expressions shared by the operators and plans. All use only built-in Spark functions."""
