"""Scalar functions that take and return Spark SQL expression strings.

They use only built-in functions, so they run in Spark's generated code and work wherever Spark
accepts an expression: `selectExpr`, `where`, `F.expr` or the body of a lambda.
"""
