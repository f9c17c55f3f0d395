"""Scalar functions, written as Spark SQL expressions so that they run inside the JVM.

Each function takes a SQL string (usually a column name) and returns a SQL string for ``selectExpr`` or
``F.expr``. The expressions nest deeply, and parsing one string is much faster than building the same
expression tree call by call from ``Column`` objects.
"""
