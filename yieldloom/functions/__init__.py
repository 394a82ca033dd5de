"""Spark SQL expression builders.

Each function takes column names or SQL expressions and returns a SQL expression string. The result
can be used in ``selectExpr``, ``where``, ``pyspark.sql.functions.expr`` or raw SQL, and is sent to
the JVM in a single call regardless of its length.
"""
