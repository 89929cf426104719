"""Predefined batch jobs that run on a data directory.

Each job is called as `job(spark, data_dir)` and returns a DataFrame. Jobs that write output also
take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Each `<name>_sql`
module reproduces the exact results of `<name>` in DuckDB SQL, as a reference for the tests.
"""
