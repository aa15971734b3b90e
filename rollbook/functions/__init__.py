"""Scalar SQL expression builders.

Each takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where`` or ``F.expr``. A wide
projection then needs one JVM call per column rather than a dozen per operator.
"""
