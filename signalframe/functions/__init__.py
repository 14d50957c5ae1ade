"""Spark SQL expression builders.

Every function takes and returns SQL expression strings, so expressions compose and a sixty-column projection needs
only a few JVM calls. Pass the result to ``selectExpr`` or ``pyspark.sql.functions.expr``.
"""
