"""Preparation stage: ingest, clean, profile and standardize input CSV lines."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.exams import (
    CATEGORICAL,
    FEATURES,
    LABEL,
    MEASUREMENT_COLUMNS,
    NUMERIC,
    VALID_CODES,
    clean_exams,
)
from foldwise.operators import association, density, normality, profiling
from foldwise.operators.cleaning import audit_rules
from foldwise.operators.ordering import shuffle_rows
from foldwise.runtime import SEED, run_concurrently
from foldwise.sources.exam_csv import LINE_KEYS, parse_lines
from foldwise.sources.feature_tables import store_features
from foldwise.sources.workspace import Workspace

DELIVERY_TABLE = "delivery"
CLEANING_REPORT = "reports/cleaning"
SUMMARY_REPORT = "reports/summary"
DISTRIBUTION_REPORT = "reports/distribution"


class IngestionResult(NamedTuple):
    """Persisted ingestion output. Every data line is in either `records` or `quarantine`."""

    records: DataFrame
    quarantine: DataFrame

    def statuses(self) -> DataFrame:
        """Return the keys and `status` of every data line, with measurements for 'ok' lines."""
        records = self.records.select(
            *LINE_KEYS, F.lit("ok").alias("status"), *MEASUREMENT_COLUMNS
        )
        malformed = self.quarantine.select(*LINE_KEYS, "status")
        return records.unionByName(malformed, allowMissingColumns=True)


def ingest(
    lines: DataFrame, workspace: Workspace, quoted: bool = False
) -> IngestionResult:
    """Write well-formed lines as typed records and quarantine the rest with their raw text.

    Both are written in a single scan, to one table partitioned by `status`.
    """
    malformed_text = F.expr("IF(status = 'ok', NULL, line_text)")
    parsed = parse_lines(lines, quoted).withColumn("line_text", malformed_text)
    ingested = workspace.replace(DELIVERY_TABLE, parsed, ["status"])
    return IngestionResult(
        ingested.filter("status = 'ok'").select(*LINE_KEYS, *MEASUREMENT_COLUMNS),
        ingested.filter("status != 'ok'").drop(*MEASUREMENT_COLUMNS),
    )


def load_and_clean(
    lines: DataFrame, workspace: Workspace, seed: int = SEED, quoted: bool = False
) -> DataFrame:
    """Ingest the lines, then write the cleaning report and clean exams with a shuffled `pos`."""
    records = ingest(lines, workspace, quoted).records
    shuffled = shuffle_rows(clean_exams(records), "line_id", seed)
    write_actions = [
        lambda: workspace.replace(
            "clean_exams", shuffled.select("line_id", "pos", *MEASUREMENT_COLUMNS)
        ),
        lambda: workspace.replace(CLEANING_REPORT, audit_rules(records, VALID_CODES)),
    ]
    return run_concurrently(workspace.spark, write_actions)[0]


def write_reports(
    exams: DataFrame, id_column: str, workspace: Workspace
) -> dict[str, DataFrame]:
    """Overwrite all profiling reports for the clean exams and return the stored tables by name."""
    full_profile = profiling.Profile.of(exams, MEASUREMENT_COLUMNS).materialized()
    numeric_profile = full_profile.only(NUMERIC)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "class_densities": lambda: density.class_density_curves(exams, NUMERIC, LABEL),
        "distribution": lambda: normality.distribution_shapes(numeric_profile),
        "pair_bins": lambda: association.pair_bins(exams, NUMERIC, LABEL),
        "correlations": lambda: association.correlations(exams, NUMERIC).filter(
            "lower_triangle"
        ),
        "densities": lambda: density.density_curves(numeric_profile),
        "histograms": lambda: profiling.histograms(numeric_profile),
        "box_plots": lambda: profiling.box_plots(numeric_profile),
        "outliers": lambda: profiling.outliers(
            exams, numeric_profile, NUMERIC, [id_column]
        ),
        "code_counts": lambda: profiling.code_counts(
            full_profile.only(CATEGORICAL).counts
        ),
        "summary": lambda: profiling.summary(full_profile),
    }
    write_actions = [
        lambda name=name: workspace.replace(f"reports/{name}", report_builders[name]())
        for name in report_builders
    ]
    return dict(zip(report_builders, run_concurrently(workspace.spark, write_actions)))


def prepare(
    lines: DataFrame, workspace: Workspace, seed: int = SEED, quoted: bool = False
) -> DataFrame:
    """Run the preparation stage and return the row counts before and after cleaning."""
    exams = load_and_clean(lines, workspace, seed, quoted)
    write_actions = [
        lambda: write_reports(exams, "line_id", workspace),
        lambda: store_features(workspace, exams, ["line_id", "pos"], FEATURES, LABEL),
    ]
    run_concurrently(workspace.spark, write_actions)
    return workspace.read(CLEANING_REPORT)
