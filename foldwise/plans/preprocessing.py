"""Jobs that preprocess typed exams: cleaning, ordering, folds, class weights and scaling."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.exams import (
    FEATURES,
    LABEL,
    TRAINING_RULES,
    VALID_CODES,
    clean_exams,
    filter_training_exams,
)
from foldwise.operators.cleaning import audit_rules, passes, filter_rejected
from foldwise.operators.folds import (
    fold_splits,
    plan_stratified_folds,
    with_balanced_weights,
)
from foldwise.operators.ordering import with_row_number, shuffle_rows
from foldwise.operators.scaling import Scaler, compute_fold_scaler_statistics
from foldwise.runtime import SEED, materialize, run_concurrently
from foldwise.sources.feature_tables import (
    load_features,
    load_scaler,
    store_features,
    store_scaler,
)
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import Workspace

SCALER_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's exams before and after cleaning, and the number failing each rule."""
    audit = audit_rules(read_table(spark, data_dir, "exams"), VALID_CODES, ["site_id"])
    return audit.withColumnRenamed("fail_all", "fail_both")


def quarantine_invalid_exams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid training exams and rejected exams to separate tables.

    Returns the rejected exams with their rejection stage and reasons.
    """
    exams = read_table(spark, data_dir, "exams")
    workspace = Workspace(spark, output_dir)
    stage = F.when(passes(*VALID_CODES), "training").otherwise("cleaning")
    rejected_exams = filter_rejected(exams, TRAINING_RULES).withColumn("stage", stage)
    write_tasks = [
        lambda: workspace.replace("rejected_exams", rejected_exams),
        lambda: workspace.replace("accepted_exams", filter_training_exams(exams)),
    ]
    return run_concurrently(spark, write_tasks)[0].select(
        "exam_id", "site_id", "stage", "reasons"
    )


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Put the cleaned exams in a reproducible random order and assign consecutive row numbers."""
    exams = _read_clean_exams(spark, data_dir)
    return shuffle_rows(exams.select("exam_id", LABEL), "exam_id", seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training exams in ID order and split each class into five contiguous folds."""
    exams = materialize(_read_training_exams(spark, data_dir).select("exam_id", LABEL))
    tasks = [
        lambda: plan_stratified_folds(exams, "exam_id", LABEL),
        lambda: with_row_number(exams, ["exam_id"]),
    ]
    fold_plan, numbered_exams = run_concurrently(spark, tasks)
    return fold_plan.assign(numbered_exams)


def shuffled_stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly assign the training exams to five stratified folds, seeded for reproducibility."""
    exams = materialize(_read_training_exams(spark, data_dir).select("exam_id", LABEL))
    return plan_stratified_folds(exams, "exam_id", LABEL, seed=seed).assign(exams)


def export_fold_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each fold's training and validation splits and return a summary of the written rows."""
    splits = fold_splits(
        _read_exams_with_folds(spark, data_dir).select(
            "exam_id", *FEATURES, LABEL, "fold"
        )
    )
    stored_splits = Workspace(spark, output_dir).replace(
        "fold_splits", splits, ["fold", "side"]
    )
    return stored_splits.groupBy("fold", "side", LABEL).agg(
        F.count("*").alias("n"),
        F.min("exam_id").alias("first_exam_id"),
        F.max("exam_id").alias("last_exam_id"),
        F.sum("age").alias("age_sum"),
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training exam so that both classes have the same total weight."""
    return with_balanced_weights(
        _read_training_exams(spark, data_dir).select("exam_id", LABEL), LABEL
    )


def scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the scaler on the cleaned exams, save it and return the stored statistics."""
    scaler = Scaler.fit(_read_clean_exams(spark, data_dir), FEATURES)
    return store_scaler(Workspace(spark, output_dir), scaler)


def scale_later_exams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = SCALER_CUTOFF,
) -> DataFrame:
    """Fit and save a scaler on exams received before the cutoff, then apply it to later exams."""
    exams = _read_clean_exams(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    is_before_cutoff = F.col("received_at") < F.lit(cutoff)
    store_scaler(workspace, Scaler.fit(exams.filter(is_before_cutoff), FEATURES))
    later_exams = exams.filter(~is_before_cutoff).select("exam_id", *FEATURES)
    return load_scaler(workspace, FEATURES).transform(later_exams)


def training_fold_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one scaler per fold on its training rows only, to avoid leaking validation data."""
    return compute_fold_scaler_statistics(
        _read_exams_with_folds(spark, data_dir), FEATURES
    )


def write_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned exams' standardized features, labels and scaler.

    Returns the stored features joined with their labels.
    """
    exams = _read_clean_exams(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    store_features(workspace, exams, ["exam_id"], FEATURES, LABEL)
    return load_features(workspace, FEATURES, LABEL)


def _read_clean_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_exams(read_table(spark, data_dir, "exams"))


def _read_training_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_training_exams(read_table(spark, data_dir, "exams"))


def _read_exams_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    exams = _read_training_exams(spark, data_dir)
    return plan_stratified_folds(exams, "exam_id", LABEL).assign(exams)
