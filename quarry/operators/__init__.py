"""Composable ``DataFrame -> DataFrame`` operators.

Each takes column names as parameters, so they chain with ``df.transform``
and carry over to other tables with the same shape.
"""
