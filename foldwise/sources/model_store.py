"""Model store that keeps one model per name, with its scaler and input and output schemas."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.learning.models import MODEL_SCHEMA, Model
from foldwise.learning.scoring import OUTPUT_SCHEMA
from foldwise.runtime import materialize, create_small_dataframe
from foldwise.sources.workspace import Workspace, build_partition_key

MODEL_TABLE = "models"

_NAMED_MODEL_SCHEMA = (
    f"model_name string, model_id bigint, saved_at timestamp, {MODEL_SCHEMA}"
)
_STORED_MODEL_SCHEMA = f"{_NAMED_MODEL_SCHEMA}, input_schema string, output_schema string, model_key string"


def get_latest_models(models: DataFrame, group_by: str) -> DataFrame:
    """Return the latest row per group by `saved_at`, breaking ties by highest `model_id`."""
    latest_row = F.max_by(F.struct(*models.columns), F.struct("saved_at", "model_id"))
    return models.groupBy(group_by).agg(latest_row.alias("newest")).select("newest.*")


def build_signature_columns() -> dict[str, Column]:
    """Build columns holding each model's input and output schemas as DDL strings."""
    typed_inputs = F.transform(
        "inputs.feature", lambda name: F.format_string("`%s` double", name)
    )
    return {
        "input_schema": F.array_join(typed_inputs, ", "),
        "output_schema": F.lit(OUTPUT_SCHEMA),
    }


def upsert_model_rows(workspace: Workspace, models: DataFrame) -> None:
    """Upsert model rows by `model_name`, keeping the latest model for each name.

    Models with other names are unaffected, and the result does not depend on call order.
    """
    candidates = models.select(
        *StructType.fromDDL(_NAMED_MODEL_SCHEMA).names
    ).withColumns(
        build_signature_columns() | {"model_key": build_partition_key("model_name")}
    )
    if workspace.exists(MODEL_TABLE):
        existing = read_model_rows(workspace).join(
            candidates, "model_name", "left_semi"
        )
        candidates = materialize(candidates.unionByName(existing))
    workspace.replace_partitions(
        MODEL_TABLE, get_latest_models(candidates, "model_name"), ["model_key"]
    )


def read_model_rows(workspace: Workspace) -> DataFrame:
    """Read the stored models, including `model_name`, `input_schema` and `output_schema`."""
    return workspace.read_or_empty(MODEL_TABLE, _STORED_MODEL_SCHEMA)


def store_models(workspace: Workspace, models: Mapping[str, Model]) -> None:
    """Save newly fitted models by name."""
    now = datetime.now(UTC)
    rows = [
        (name, uuid.uuid4().int >> 65, now, *model.to_row())
        for name, model in models.items()
    ]
    upsert_model_rows(
        workspace, create_small_dataframe(workspace.spark, rows, _NAMED_MODEL_SCHEMA)
    )


def load_model(workspace: Workspace, model_name: str) -> Model:
    """Load the model stored under `model_name`."""
    rows = (
        read_model_rows(workspace).filter(F.col("model_name") == model_name).collect()
    )
    if not rows:
        raise LookupError(f"no model named {model_name!r} in {workspace.root}")
    return Model.from_row(rows[0])
