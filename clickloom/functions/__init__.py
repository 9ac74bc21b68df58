"""Scalar expression builders based on Spark's built-in functions.

They take and return Spark SQL strings for use in `selectExpr` and `where`. Projections are generated from
settings and span dozens of columns; using strings sends each projection to the JVM in a single call.
"""
