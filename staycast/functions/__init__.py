"""Row-level transformations as Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``.

A feature vector has hundreds of expression nodes. A SQL string reaches Catalyst in one call,
whereas ``Column`` objects would require a JVM call per node.
"""
