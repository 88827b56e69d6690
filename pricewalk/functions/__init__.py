"""Formulas implemented as Spark SQL expressions.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or
``spark.sql``. The expressions are evaluated in the JVM.
"""
