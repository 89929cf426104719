"""Helpers for reading test tables and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from foldwise.exams import FEATURES


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return a pandas DataFrame."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pandas()


def to_sorted_pandas(df, *sort_columns):
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a Spark DataFrame equals a pandas DataFrame, ignoring row order.

    Floats are compared with a relative tolerance.
    """
    actual = to_sorted_pandas(actual)
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    pd.testing.assert_frame_equal(
        actual.sort_values(sort_columns, ignore_index=True),
        expected.sort_values(sort_columns, ignore_index=True),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance / 100,
    )


def load_clean_exams_pdf(data_dir):
    """Load exams with valid category codes, replacing infinite values with NaN."""
    exams = pd.read_parquet(f"{data_dir}/exams.parquet").sort_values("exam_id")
    exams["st_depression"] = exams.st_depression.replace([np.inf, -np.inf], np.nan)
    return exams[(exams.num_major_vessels < 4) & (exams.thalassemia > 0)].reset_index(
        drop=True
    )


def load_training_exams_pdf(data_dir):
    """Load clean exams that have no missing features and a binary label."""
    exams = load_clean_exams_pdf(data_dir).dropna(subset=list(FEATURES))
    return exams[exams.risk.isin([0, 1])].reset_index(drop=True)


def standardized(exams, reference=None):
    """Return the standardized feature matrix, using statistics from `reference` if given."""
    fit_features = (exams if reference is None else reference)[list(FEATURES)].to_numpy(
        float
    )
    scales = np.where(np.ptp(fit_features, axis=0) > 0, fit_features.std(axis=0), 1)
    return (exams[list(FEATURES)].to_numpy(float) - fit_features.mean(axis=0)) / scales


def get_executed_plan(df):
    """Return the physical plan as a string, whether or not the query has run yet."""
    return df._jdf.queryExecution().executedPlan().toString()
