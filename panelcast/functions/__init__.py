"""Column-level expression builders.

Each function takes and returns Spark SQL expression strings. This sends a wide projection to the JVM in one
call, whereas the equivalent tree of `Column` objects would take thousands. Both compile to the same code.
"""
