"""Scalar expression helpers.

Most take and return Spark SQL expression strings, for use in ``selectExpr``, ``where`` or ``F.expr``.
Tables here have hundreds of columns, and building a projection from SQL strings is an order of
magnitude faster than building it from ``Column`` operators.
"""
