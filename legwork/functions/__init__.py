"""Column expression builders based on Spark's built-in functions.

They take and return Spark SQL strings, so they compose in `selectExpr`, filters, join conditions and
array lambdas, and a long expression needs only one JVM call.
"""
