"""Column expressions, and the array arithmetic that tasks apply to their blocks of rows."""
