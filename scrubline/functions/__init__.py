"""Scalar expression builders.

Unless documented otherwise, functions take and return Spark SQL expression strings. Expressions
over 131 fields are large, and a string reaches the JVM in one call, whereas a Column tree needs one
call per node.
"""
