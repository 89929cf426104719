"""Readers for input tables, each a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table's existing and newly arriving files as a streaming DataFrame."""
    # The file source requires a directory or glob; the braces turn either layout into a glob.
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
