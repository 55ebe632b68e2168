"""Expressions shared across operators, plus a few array routines that run inside Spark tasks.

The functions in `text`, `times`, `hashing` and `bitsets` take and return Spark SQL strings, for use in
`selectExpr` or `expr`. They are applied to every column of every table, and each operation on a Column
object costs a dozen JVM calls, which would add seconds per submission. Quote column names with `text.quoted`.
"""
