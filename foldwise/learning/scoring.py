"""Apply fitted models to DataFrames. Scoring is a narrow transformation, with no join or shuffle.

Linear models compile to SQL expressions; trees and networks run in an Arrow UDF. Rows with a null,
NaN or infinite feature get null outputs.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foldwise.functions.classification import class_from_score
from foldwise.functions.columns import array, finite_or_null, number, quoted
from foldwise.learning.models import SVM, Model
from foldwise.runtime import get_broadcast_threshold, make_temp_path

OUTPUT_SCHEMA = "margin double, score double, prediction int"
_MODELS_PER_PASS = 64


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add `margin`, `score` (the probability of class 1) and `prediction` columns.

    A support vector machine predicts by the sign of its margin, even if its score disagrees.
    """
    return score_with_selected_model(df, [model], "0")


def score_with_selected_model(
    df: DataFrame, models: Sequence[Model], index_expr: str
) -> DataFrame:
    """Like `score`, but select each row's model with the SQL expression `index_expr`.

    The models must take the same features, in any order.
    """
    features = models[0].scaler.features
    models[0].scaler.require_features(df)
    if any(set(model.scaler.features) != set(features) for model in models):
        raise ValueError("models that score together must take the same features")
    if all(model.is_linear for model in models):
        margins_df = _with_linear_margin(df, models, index_expr, features)
    else:
        margins_df = df.withColumn(
            "margin", _arrow_margin(models, index_expr, features)
        )
    link_params = array(
        f"struct({number(slope)} AS slope, {number(offset)} AS offset, {kind == SVM} AS by_sign)"
        for kind, (slope, offset) in ((model.kind, model.sigmoid) for model in models)
    )
    prediction_expr = f"IF(_link.by_sign, int(margin > 0), {class_from_score('score')})"
    return (
        margins_df.withColumn("_link", F.expr(f"{link_params}[{index_expr}]"))
        .withColumn(
            "score", F.expr("1 / (1 + exp(_link.slope * margin + _link.offset))")
        )
        .withColumn("prediction", F.expr(prediction_expr))
        .drop("_link")
    )


def score_with_all_models(
    df: DataFrame, models: Mapping[int, Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Score every row with every model in one scan, returning a row per input and `model_id`."""
    if not models:
        empty_expr = (
            f"inline(CAST(array() AS array<struct<model_id bigint, {OUTPUT_SCHEMA}>>))"
        )
        return df.select(*keep_cols, F.expr(empty_expr))
    model_ids = array(f"{model_id}L" for model_id in models)
    exploded_df = df.selectExpr("*", f"posexplode({model_ids}) AS (_choice, model_id)")
    scored_df = score_with_selected_model(exploded_df, list(models.values()), "_choice")
    return scored_df.select(*keep_cols, "model_id", "margin", "score", "prediction")


def score_with_model_table(
    df: DataFrame, model_table: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Apply `score_with_all_models` to every model in a model table of any size.

    Models are fetched in batches sized to the broadcast threshold. The scores of every batch
    except the last are spilled to shared storage before the next batch is used.
    """
    spark = df.sparkSession
    sized_df = model_table.withColumn(
        "_bytes", F.octet_length(F.to_json(F.struct("*")))
    )
    batches = _batch_models(sized_df.toLocalIterator(), get_broadcast_threshold(spark))
    scored_df = score_with_all_models(df, next(batches), keep_cols)
    spill_path = None
    for batch in batches:
        spill_path = spill_path or make_temp_path(spark)
        scored_df.write.mode("append").parquet(spill_path)
        scored_df = score_with_all_models(df, batch, keep_cols)
    return (
        scored_df.union(spark.read.schema(scored_df.schema).parquet(spill_path))
        if spill_path
        else scored_df
    )


def _batch_models(
    model_rows: Iterable[Row], max_bytes: int
) -> Iterator[dict[int, Model]]:
    batch, batch_bytes = {}, 0
    for row in model_rows:
        if batch and (
            batch_bytes + row["_bytes"] > max_bytes or len(batch) == _MODELS_PER_PASS
        ):
            yield batch
            batch, batch_bytes = {}, 0
        batch[row.model_id] = Model.from_row(row)
        batch_bytes += row["_bytes"]
    yield batch


def _with_linear_margin(
    df: DataFrame, models: Sequence[Model], index_expr: str, features: Sequence[str]
) -> DataFrame:
    """Add `margin`, looking up parameters by index so the generated code stays one model's size."""

    def to_param_struct(model: Model) -> str:
        terms = {
            name: f"struct({number(weight)} AS w, {number(mean)} AS mean, {number(scale)} AS scale)"
            for weight, (name, _, mean, scale) in zip(
                model.weights, model.scaler.scales
            )
        }
        fields = ", ".join(f"{terms[name]} AS x{i}" for i, name in enumerate(features))
        return f"struct({number(model.intercept)} AS intercept, {fields})"

    dot_product = " + ".join(
        f"_model.x{i}.w * (({quoted(name)} - _model.x{i}.mean) / _model.x{i}.scale)"
        for i, name in enumerate(features)
    )
    return (
        df.withColumn(
            "_model", F.expr(f"{array(map(to_param_struct, models))}[{index_expr}]")
        )
        .withColumn("margin", F.expr(f"_model.intercept + ({dot_product})"))
        .withColumn("margin", F.expr(finite_or_null("margin")))
        .drop("_model")
    )


def _arrow_margin(
    models: Sequence[Model], index_expr: str, features: Sequence[str]
) -> Column:
    @F.arrow_udf("double")
    def margin(model_indices: pa.Array, *columns: pa.Array) -> pa.Array:
        values = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        is_valid = np.isfinite(values).all(axis=0)
        margins = np.full(len(model_indices), np.nan)
        for i, model in enumerate(models):
            row_indices = np.flatnonzero(
                is_valid & (model_indices.to_numpy(zero_copy_only=False) == i)
            )
            inputs = [
                (values[features.index(name), row_indices] - mean) / scale
                for name, _, mean, scale in model.scaler.scales
            ]
            margins[row_indices] = model.margins(np.stack(inputs))
        return pa.array(margins, from_pandas=True)

    return margin(F.expr(index_expr), *map(quoted, features))
