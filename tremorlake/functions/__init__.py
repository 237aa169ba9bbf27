"""Scalar SQL expression builders that use only Spark's built-in functions.

Each takes column names or SQL expressions and returns a SQL expression, so they can be nested and passed to
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. Positions are always given longitude first.
"""
