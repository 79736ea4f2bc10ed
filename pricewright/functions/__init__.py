"""Spark SQL expression builders.

Expressions are SQL strings, not ``Column`` objects. Feature tables are hundreds of columns wide,
and ``selectExpr`` needs a single JVM call, whereas ``Column`` arithmetic needs several calls per
operator. Wrap any expression in ``pyspark.sql.functions.expr`` to get a ``Column``.
"""
