"""Column expressions shared by the operators: layouts, text coercion, flags."""
