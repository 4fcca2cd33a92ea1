"""Scalar and aggregate expression builders that use only Spark's built-in functions.

Each takes and returns SQL expression strings, for use with ``selectExpr``, ``where`` or
:func:`holdfast.functions.sql.with_sql`. A string reaches the JVM in a single Py4J call, whereas a
``Column`` tree costs several calls per node, which adds seconds to a twenty-column projection.
"""
