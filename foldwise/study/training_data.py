"""Build a study's training set from an exam table or from stored features."""

from pyspark.sql import DataFrame

from foldwise.exams import (
    BINARY_LABEL,
    COMPLETE_FEATURES,
    FEATURES,
    LABEL,
    filter_training_exams,
)
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.cleaning import filter_valid
from foldwise.operators.folds import plan_stratified_folds
from foldwise.runtime import SEED
from foldwise.sources.feature_tables import load_features, load_scaler
from foldwise.sources.workspace import Workspace


def build_exam_training_set(
    exams: DataFrame, shuffled: bool = False, seed: int = SEED
) -> TrainingSet:
    """Standardize the exams eligible for training and split them into five stratified folds."""
    training_exams = filter_training_exams(exams)
    return TrainingSet.standardize(
        training_exams, "exam_id", FEATURES, LABEL, shuffled=shuffled, seed=seed
    )


def load_training_set(
    workspace: Workspace, shuffled: bool = True, seed: int = SEED
) -> TrainingSet:
    """Load stored rows with complete features and a binary label into five stratified folds."""
    valid_df = filter_valid(
        load_features(workspace, FEATURES, LABEL), (COMPLETE_FEATURES, BINARY_LABEL)
    )
    id_column = valid_df.columns[0]
    folds = plan_stratified_folds(
        valid_df, id_column, LABEL, seed=seed if shuffled else None
    )
    return TrainingSet(
        valid_df, id_column, LABEL, load_scaler(workspace, FEATURES), folds, seed
    )


def rename_to_exam_columns(predictions: DataFrame) -> DataFrame:
    """Rename the ID and label columns of a training set's predictions to match the exam table."""
    return predictions.withColumnsRenamed({"row_id": "exam_id", "label": LABEL})
