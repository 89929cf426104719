"""A job's output directory, holding named tables on any file system that Spark can write to."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.columns import quoted
from foldwise.runtime import make_temp_path, create_small_dataframe

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "enforceSchema": "false"},
    "json": {"ignoreNullFields": "false"},
}


class Workspace:
    """Tables stored under `root`, which defaults to a new path in the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else make_temp_path(spark)

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        file_system, path = self._locate(name)
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the table's path exists."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def children(self, name: str) -> list[str]:
        """List the names of the table's subdirectories."""
        file_system, path = self._locate(name)
        entries = file_system.listStatus(path) if file_system.exists(path) else ()
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def is_complete(self, name: str) -> bool:
        """Return whether the table has the `_SUCCESS` marker left by a completed `replace`."""
        return self.exists(f"{name}/_SUCCESS")

    def read(
        self,
        name: str,
        schema: str | StructType | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a table, with its columns in schema order if a schema is given."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = self.spark.read.options(
            mode="FAILFAST", **_FORMAT_OPTIONS[file_format]
        )
        rows = reader.load(self.path(name), file_format, struct_type)
        return rows.select(*map(quoted, struct_type.names)) if struct_type else rows

    def read_or_empty(
        self, name: str, schema: str | StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if self.exists(name):
            return self.read(name, schema, file_format)
        return create_small_dataframe(self.spark, [], schema)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table and read it back from storage."""
        _create_writer(rows, file_format).save(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        return self.read(name, rows.schema, file_format)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        """Overwrite only the partitions present in `rows`; retries are idempotent."""
        writer = _create_writer(rows, file_format).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path(name), mode="overwrite", partitionBy=list(partition_by))

    def latest_version(self, name: str) -> int:
        """Return the highest number among committed `key=number` subdirectories, or -1 if none."""
        version_dirs = [
            child for child in self.children(name) if child.partition("=")[2].isdigit()
        ]
        dirs_by_version = {
            int(child.partition("=")[2]): child for child in version_dirs
        }
        for version in sorted(dirs_by_version, reverse=True):
            if self.is_complete(f"{name}/{dirs_by_version[version]}"):
                return version
        return -1

    def add_version(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a new version of a small table. Readers see the previous one until it commits."""
        return self.replace(f"{name}/version={self.latest_version(name) + 1}", rows)

    def read_latest(self, name: str, schema: str | StructType) -> DataFrame:
        """Read the latest version committed by `add_version`, or an empty DataFrame if none."""
        return self.read_or_empty(f"{name}/version={self.latest_version(name)}", schema)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to the table."""
        _create_writer(rows, "parquet").save(self.path(name), mode="append")

    def _locate(self, name: str) -> tuple[JavaObject, JavaObject]:
        """Return the table's Hadoop `FileSystem` and `Path`, which PySpark does not wrap."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def build_partition_key(column_name: str) -> Column:
    """Build a path-safe partition value from an arbitrary string column.

    A readable prefix is followed by a hash, which prevents collisions between names that file
    systems may treat as equal, such as those differing in case, whitespace or Unicode form.
    """
    prefix = F.left(F.regexp_replace(column_name, "[^A-Za-z0-9]+", "_"), F.lit(40))
    return F.coalesce(
        F.concat(prefix, F.lit("-"), F.md5(column_name)), F.lit("unnamed")
    )


def _create_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer that emits `_SUCCESS`, which `is_complete` needs and some clusters disable."""
    marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    return rows.write.format(file_format).options(
        **_FORMAT_OPTIONS[file_format], **marker_options
    )
