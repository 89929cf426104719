"""Jobs that profile the cleaned exams. Null and non-finite values are ignored per column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.exams import CATEGORICAL, LABEL, MEASUREMENT_COLUMNS, NUMERIC, clean_exams
from foldwise.operators import association, density, normality, profiling
from foldwise.operators.profiling import Profile
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import Workspace
from foldwise.study.preparation import (
    DISTRIBUTION_REPORT,
    SUMMARY_REPORT,
    write_reports,
)


def describe_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary report: count, mean, standard deviation, min, max and exact quartiles."""
    report = profiling.summary(
        Profile.of(_read_clean_exams(spark, data_dir), MEASUREMENT_COLUMNS)
    )
    return Workspace(spark, output_dir).replace(SUMMARY_REPORT, report)


def site_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each site."""
    return profiling.summary(
        Profile.of(_read_clean_exams(spark, data_dir), MEASUREMENT_COLUMNS, ["site_id"])
    )


def approx_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics in a single pass with bounded memory.

    Quartiles are approximate, with a rank error of at most 0.1%.
    """
    return profiling.approximate_summary(
        _read_clean_exams(spark, data_dir), MEASUREMENT_COLUMNS
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each numeric column, including empty bins."""
    return profiling.histograms(_build_numeric_profile(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate per numeric column, also scaled to histogram counts."""
    return density.density_curves(_build_numeric_profile(spark, data_dir))


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves per numeric column and risk class, weighted by class proportion."""
    return density.class_density_curves(
        _read_clean_exams(spark, data_dir), NUMERIC, LABEL
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, fences, whiskers and outlier counts per numeric column."""
    return profiling.box_plots(_build_numeric_profile(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements that fall outside their column's box plot fences."""
    exams = _read_clean_exams(spark, data_dir)
    outliers = profiling.outliers(
        exams, Profile.of(exams, NUMERIC), NUMERIC, ["exam_id", "site_id"]
    )
    return outliers.select("exam_id", "column_name", "site_id", "measured", "side")


def distribution_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distribution report: normality test, skewness and kurtosis per numeric column."""
    report = normality.distribution_shapes(_build_numeric_profile(spark, data_dir))
    return Workspace(spark, output_dir).replace(DISTRIBUTION_REPORT, report)


def site_normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric column for normality within each site."""
    return normality.normality_tests(
        Profile.of(_read_clean_exams(spark, data_dir), NUMERIC, ["site_id"])
    )


def sampled_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric column for normality on a seeded sample of up to 5,000 values.

    The p-value is unreliable for larger samples.
    """
    return normality.sampled_normality_tests(
        _read_clean_exams(spark, data_dir), "exam_id", NUMERIC
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each code in the categorical columns, including the label."""
    counts = profiling.code_counts(
        profiling.value_counts(_read_clean_exams(spark, data_dir), CATEGORICAL)
    )
    return counts.withColumn("code", F.col("code").cast("int"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns and flag its lower triangle."""
    return association.correlations(_read_clean_exams(spark, data_dir), NUMERIC)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric columns, per risk class."""
    return association.pair_bins(_read_clean_exams(spark, data_dir), NUMERIC, LABEL)


def explore_exams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiling reports and return their key statistics for each numeric column."""
    reports = write_reports(
        _read_clean_exams(spark, data_dir), "exam_id", Workspace(spark, output_dir)
    )
    max_bin_counts = (
        reports["histograms"]
        .groupBy("column_name")
        .agg(F.max("n").alias("fullest_bin_n"))
    )
    outlier_counts = reports["box_plots"].selectExpr(
        "column_name", "n_below + n_above AS outliers"
    )
    strongest_correlations = association.find_strongest_correlations(
        reports["correlations"], NUMERIC
    )
    return (
        reports["distribution"]
        .join(max_bin_counts, "column_name")
        .join(outlier_counts, "column_name")
        .select("column_name", "n", "fullest_bin_n", "outliers", "skewness", "kurtosis")
        .join(strongest_correlations, "column_name", "left")
    )


def _read_clean_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_exams(read_table(spark, data_dir, "exams"))


def _build_numeric_profile(spark: SparkSession, data_dir: str) -> Profile:
    return Profile.of(_read_clean_exams(spark, data_dir), NUMERIC).materialized()
