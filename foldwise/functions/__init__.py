"""Row-level expression builders. Each returns Spark SQL for `selectExpr`, `filter` or `expr`."""
