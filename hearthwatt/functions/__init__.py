"""Spark SQL expression builders. All expressions are evaluated in the JVM.

Builders take column names or SQL strings and return SQL strings for use with `selectExpr`, `where`,
`expr` and the helpers in `functions.sql`. A SQL string reaches the JVM in a single Py4J call,
whereas each `Column` operator takes about a dozen, which adds up to seconds for wide tables.
"""
