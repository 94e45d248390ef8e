"""Spark SQL expression builders for log records.

Each function takes and returns SQL expression strings, so calls can be nested and passed to ``selectExpr``,
``where``, ``spark.sql`` and :func:`coldtrail.functions.sql.named_columns`. They run in the JVM; only
:mod:`coldtrail.functions.encoding` works on Arrow batches instead.
"""
