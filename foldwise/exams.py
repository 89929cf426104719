"""Column definitions and validation rules for clinical exam records."""

from pyspark.sql import DataFrame

from foldwise.functions.columns import is_finite
from foldwise.operators.cleaning import Rule, filter_valid

FEATURES = (
    "age",
    "sex",
    "chest_pain_type",
    "resting_blood_pressure",
    "cholesterol",
    "fasting_blood_sugar",
    "resting_ecg",
    "max_heart_rate",
    "exercise_induced_angina",
    "st_depression",
    "st_slope",
    "num_major_vessels",
    "thalassemia",
)
LABEL = "risk"
MEASUREMENT_COLUMNS = (*FEATURES, LABEL)

NUMERIC = (
    "age",
    "resting_blood_pressure",
    "cholesterol",
    "max_heart_rate",
    "st_depression",
)
CATEGORICAL = tuple(name for name in MEASUREMENT_COLUMNS if name not in NUMERIC)

# Expected header of an input CSV file; its fields map to MEASUREMENT_COLUMNS by position.
CSV_HEADER = (
    "age,sex,cp,trtbps,chol,fbs,restecg,thalachh,exng,oldpeak,slp,caa,thall,output"
)

# Spark orders NaN above every number, so a lower bound alone would not reject it.
VALID_CODES = (
    Rule("vessels", "num_major_vessels < 4"),
    Rule("thalassemia", "thalassemia > 0 AND NOT isnan(thalassemia)"),
)
COMPLETE_FEATURES = Rule("features", " AND ".join(map(is_finite, FEATURES)))
BINARY_LABEL = Rule("label", f"{LABEL} IN (0, 1)")
TRAINING_RULES = (*VALID_CODES, COMPLETE_FEATURES, BINARY_LABEL)


def clean_exams(exams: DataFrame) -> DataFrame:
    """Drop exams with invalid category codes; the result may still contain missing values."""
    return filter_valid(exams, VALID_CODES)


def filter_scorable_exams(exams: DataFrame) -> DataFrame:
    """Return exams with valid codes and complete features, regardless of label."""
    return filter_valid(exams, (*VALID_CODES, COMPLETE_FEATURES))


def filter_training_exams(exams: DataFrame) -> DataFrame:
    """Return exams with valid codes, complete features and a label of 0 or 1."""
    return filter_valid(exams, TRAINING_RULES)
