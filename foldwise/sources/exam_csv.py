"""Read, parse and audit exam CSV files as a table of raw lines.

A line table has `line_id`, `file_id`, `line_no` (1-based) and `line_text`. Line 1 of a file is
always treated as the header. Every other non-blank line should contain 14 unquoted fields, each
empty or a plain decimal number, optionally padded with ASCII whitespace. Use `quoted` for standard
CSV exports: it also accepts RFC 4180 quotes and numbers like `1e3`, `.5` and `+1`. Line-based
processing preserves the raw text of malformed records and lets large files be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.exams import CSV_HEADER, MEASUREMENT_COLUMNS
from foldwise.operators.joins import broadcast_if_small
from foldwise.operators.ordering import with_row_number
from foldwise.runtime import materialize
from foldwise.sources.tables import read_table

LINE_KEYS = ("line_id", "file_id", "line_no")

# In Java regexes, \s matches only ASCII whitespace and (?i) ignores case only for ASCII.
_FIELD_PATTERN = r"\s*+(?:-?[0-9]++(?:\.[0-9]++)?+)?+\s*+"
_SINGLE_FIELD_PATTERN = rf"\A{_FIELD_PATTERN}\z"
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(MEASUREMENT_COLUMNS) - 1}}}\z"
)
_NUMBER_PATTERN = (
    r"\s*+(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)?+\s*+"
)
_QUOTED_FIELD_PATTERN = rf'(?>\s*+"{_NUMBER_PATTERN}"\s*+|{_NUMBER_PATTERN})'
_QUOTED_RECORD_PATTERN = rf"\A{_QUOTED_FIELD_PATTERN}(?:,{_QUOTED_FIELD_PATTERN}){{{len(MEASUREMENT_COLUMNS) - 1}}}\z"
_ANY_QUOTED_FIELD_PATTERN = r'(?<![^,])\s*+"(?:[^"]++|"")*+"'
_HEADER_PATTERN = r"(?i)\A\x{FEFF}?\s*" + CSV_HEADER.replace(",", r"\s*,\s*") + r"\s*\z"
_NON_BLANK_PATTERN = r"\S"


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as `file_path`, `line_no` and `line_text`.

    Spark splits large files into blocks, and lines within a block get consecutive IDs. Adding a
    per-block offset converts those IDs to line numbers.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("arrival"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = materialize(
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.max("arrival").alias("last_arrival"))
        .select(
            "file_path",
            "block",
            (cumulative_lines - F.col("last_arrival")).alias("shift"),
        )
    )
    return lines.join(broadcast_if_small(offsets), ["file_path", "block"]).selectExpr(
        "file_path", "int(arrival + shift) AS line_no", "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as a line table, assigning `file_id` in path order."""
    lines = read_raw_lines(spark, path)
    paths = materialize(lines.filter("line_no = 1").select("file_path"))
    file_ids = materialize(with_row_number(paths, ["file_path"], name="file_id"))
    return (
        lines.join(broadcast_if_small(file_ids), "file_path")
        .withColumn("line_id", F.expr("shiftleft(file_id, 32) + line_no"))
        .select(*LINE_KEYS, "line_text", "file_path")
    )


def load_input_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load lines from `csv_path` if given, otherwise from the `exam_lines` table in `data_dir`."""
    return (
        read_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "exam_lines")
    )


def parse_lines(
    lines: DataFrame, quoted: bool = False, keep_blank: bool = False
) -> DataFrame:
    """Parse each data line into a `status` and 14 measurements, which are null unless it is 'ok'.

    The error statuses are 'wrong_width' and 'bad_number'. Blank lines are skipped, or marked
    'wrong_width' if `keep_blank` is set.
    """
    line = F.col("line_text")
    fields = F.split(F.replace(line, F.lit('"')) if quoted else line, ",")
    is_well_formed = line.rlike(_QUOTED_RECORD_PATTERN if quoted else _RECORD_PATTERN)
    cast_exprs = ", ".join(
        f"try_cast(_fields[{i}] AS double)" for i in range(len(MEASUREMENT_COLUMNS))
    )
    is_ok = F.col("_fields").isNotNull()
    if quoted:
        has_overflow = (
            "greatest(array_max(_values), -array_min(_values)) <=> double('inf')"
        )
        is_ok = is_ok & ~F.expr(has_overflow)
        line = F.regexp_replace(line, _ANY_QUOTED_FIELD_PATTERN, "")
    return (
        lines.filter(F.col("line_no") != 1 if keep_blank else _is_data_line())
        .withColumn("_fields", F.when(is_well_formed, fields))
        .withColumn("_values", F.expr(f"array({cast_exprs})"))
        .withColumn(
            "status", F.when(is_ok, "ok").otherwise(_classify_parse_error(line))
        )
        .selectExpr(
            "* EXCEPT (_fields, _values)",
            *(
                f"IF(status = 'ok', _values[{i}], NULL) {name}"
                for i, name in enumerate(MEASUREMENT_COLUMNS)
            ),
        )
    )


def audit_files(lines: DataFrame, group_by: Sequence[str] = ("file_id",)) -> DataFrame:
    """Validate each file's header and count its data lines by parse status."""
    return (
        lines.withColumn("status", F.when(_is_data_line(), _classify_line()))
        .withColumn(
            "good_header",
            (F.col("line_no") == 1) & F.col("line_text").rlike(_HEADER_PATTERN),
        )
        .groupBy(*group_by)
        .agg(
            F.expr("count_if(good_header) > 0 AS header_ok"),
            F.expr("count(status) AS data_lines"),
            F.expr("count_if(status = 'wrong_width') AS wrong_width"),
            F.expr("count_if(status = 'bad_number') AS bad_number"),
            F.expr("count_if(status = 'ok') AS good_lines"),
        )
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and field, using lines with the expected field count.

    Any non-numeric value gives 'string'; otherwise an empty value or decimal point gives 'double'.
    """
    field = F.col("field")
    full_width_fields = f"IF(size(fields) = {len(MEASUREMENT_COLUMNS)}, fields, NULL)"
    exploded_fields = (
        lines.filter("line_no != 1")
        .select(
            "file_id",
            F.col("line_text").rlike(_RECORD_PATTERN).alias("all_numbers"),
            F.split("line_text", ",").alias("fields"),
        )
        .selectExpr("*", f"posexplode({full_width_fields}) AS (at, field)")
    )
    return (
        exploded_fields.groupBy("file_id", F.expr("at + 1").alias("field_no"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(~field.rlike(_NON_BLANK_PATTERN)).alias("n_empty"),
            F.count_if(
                ~F.col("all_numbers") & ~field.rlike(_SINGLE_FIELD_PATTERN)
            ).alias("n_text"),
            F.bool_or(field.contains(".")).alias("has_point"),
        )
        .selectExpr(
            "* EXCEPT (has_point)",
            """CASE WHEN n_text > 0 THEN 'string' WHEN n_empty > 0 OR has_point THEN 'double'
                ELSE 'integer' END AS inferred_type""",
        )
    )


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & F.col("line_text").rlike(_NON_BLANK_PATTERN)


def _classify_parse_error(line: Column) -> Column:
    has_all_fields = F.size(F.split(line, ",")) == len(MEASUREMENT_COLUMNS)
    return F.when(has_all_fields, "bad_number").otherwise("wrong_width")


def _classify_line() -> Column:
    return F.when(F.col("line_text").rlike(_RECORD_PATTERN), "ok").otherwise(
        _classify_parse_error(F.col("line_text"))
    )
