"""Column expressions composed from Spark's built-in functions.

Arguments are SQL expression strings, usually just a column name.
"""
