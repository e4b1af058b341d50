"""Column expressions and small NumPy helpers that run on executors.

Arguments of type ``str`` are column names or Spark SQL expressions.
"""
