"""Jobs that ingest raw CSV files into tables."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams import FEATURES, LABEL, MEASUREMENT_COLUMNS
from foldwise.operators.profiling import Profile, summary
from foldwise.sources import exam_csv
from foldwise.sources.feature_tables import load_features
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import Workspace
from foldwise.study.preparation import SUMMARY_REPORT, ingest, load_and_clean, prepare


def ingest_exam_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Ingest CSV lines as typed records, quarantine invalid ones and return each data line's status.

    Reads the `exam_lines` table, or the CSV files (with headers) at `csv_path` if given. Set
    `quoted` to parse standard CSV exports, with quoted fields and numbers like `1e3`, `.5` and `+1`.
    """
    lines = exam_csv.load_input_lines(spark, data_dir, csv_path)
    return ingest(lines, Workspace(spark, output_dir), quoted).statuses()


def load_and_clean_exams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest and clean the exams, then write their summary report.

    Rows with invalid codes are dropped; the rest are put in random order and given row numbers.
    """
    workspace = Workspace(spark, output_dir)
    exams = load_and_clean(
        exam_csv.load_input_lines(spark, data_dir, csv_path), workspace
    )
    workspace.replace(SUMMARY_REPORT, summary(Profile.of(exams, MEASUREMENT_COLUMNS)))
    return exams


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Run the full preparation stage and return the stored, standardized training table."""
    workspace = Workspace(spark, output_dir)
    prepare(exam_csv.load_input_lines(spark, data_dir, csv_path), workspace)
    return load_features(workspace, FEATURES, LABEL)


def audit_csv_folder(spark: SparkSession, csv_path: str) -> DataFrame:
    """Validate the header and data lines of each CSV file in a folder against the exam schema."""
    return exam_csv.audit_files(exam_csv.read_raw_lines(spark, csv_path), ["file_path"])


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types to detect columns that would not load as numeric."""
    return exam_csv.infer_field_types(read_table(spark, data_dir, "exam_lines"))
