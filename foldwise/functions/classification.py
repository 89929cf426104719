"""SQL expressions for binary classification. Class 1 is the positive class."""

from foldwise.functions.columns import number

THRESHOLD = 0.5
SCORE_CLIP = 1e-7

# Metrics over the confusion matrix columns tp, fp, tn and fn; a zero denominator gives 0.
CONFUSION_RATES = (
    "coalesce(try_divide(tp + tn, tp + fp + tn + fn), 0D) AS accuracy",
    "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
    "coalesce(try_divide(tp, tp + fn), 0D) AS recall",
    "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1_score",
)


def class_from_score(score: str, threshold: float = THRESHOLD) -> str:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return f"int({score} > {number(threshold)})"


def predicted_class(margin: str, score: str) -> str:
    """Classify by the margin's sign, falling back to the score if the margin is null or NaN."""
    return f"coalesce(int(nanvl({margin}, NULL) > 0), {class_from_score(score)})"


def cross_entropy(label: str, score: str) -> str:
    """Compute per-row log loss, clipping the score so that confident errors have a finite loss."""
    clipped = (
        f"least(greatest({score}, {number(SCORE_CLIP)}), {number(1 - SCORE_CLIP)})"
    )
    return f"-ln(IF({label} = 1, {clipped}, 1 - {clipped}))"
