"""Labelled, standardized training data with fold assignments, used by all learners and searches."""

import hashlib
import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from threading import Lock
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import quoted, seeded_choice, seeded_hash
from foldwise.learning.blocks import Block, BlockDataset, Partials
from foldwise.learning.models import Model
from foldwise.learning.scoring import score_with_selected_model
from foldwise.operators.folds import NUM_FOLDS, FoldAssignment, plan_stratified_folds
from foldwise.operators.scaling import Scaler
from foldwise.runtime import SEED, run_concurrently

BLOCK_ROWS = 20_000
# Sentinel fold number that matches no row, so that nothing is held out.
NO_FOLD = -1


class FitSpec(NamedTuple):
    """The hyperparameters and held-out fold of one model fit (None trains on all folds)."""

    settings: Hashable
    held_out: int | None = None


class TrainingSet:
    """Rows of `row_id`, `label`, `fold` and standardized features. Use as a context manager."""

    def __init__(
        self,
        rows: DataFrame,
        row_id: str,
        label: str,
        scaler: Scaler,
        folds: FoldAssignment,
        seed: int,
    ) -> None:
        """Wrap rows already standardized by `scaler`, which is attached to fitted models."""
        self.rows = rows.select(
            F.col(row_id).alias("row_id"),
            F.col(label).cast("int").alias("label"),
            folds.column.alias("fold"),
            *map(quoted, scaler.features),
        )
        if not set(folds.sizes) <= {0, 1}:
            raise ValueError(f"{label} must be 0 or 1, but holds {sorted(folds.sizes)}")
        self.scaler = scaler
        self.folds = folds
        self.seed = seed
        self.size = sum(folds.training_rows().values())
        self._shared: dict[Hashable, Any] = {}
        self._making: dict[Hashable, Lock] = defaultdict(Lock)
        self._opened = ExitStack()

    @classmethod
    def standardize(
        cls,
        rows: DataFrame,
        row_id: str,
        features: Sequence[str],
        label: str,
        fold_count: int = NUM_FOLDS,
        shuffled: bool = False,
        seed: int = SEED,
    ) -> Self:
        """Fit a scaler on raw rows and split them into stratified folds, by id or shuffled."""
        scaler, folds = run_concurrently(
            rows.sparkSession,
            [
                lambda: Scaler.fit(rows, features),
                lambda: plan_stratified_folds(
                    rows, row_id, label, fold_count, seed if shuffled else None
                ),
            ],
        )
        return cls(scaler.transform(rows), row_id, label, scaler, folds, seed)

    @property
    def has_both_classes(self) -> bool:
        """Whether the data contains both positive and negative labels."""
        return len(self.folds.sizes) == 2

    def require_both_classes(self, held_out_folds: Iterable[int | None]) -> None:
        """Raise if holding out any one of the given folds leaves fewer than two classes."""
        for fold in set(held_out_folds):
            if len(self.folds.training_rows(fold)) < 2:
                fold_suffix = "" if fold is None else f" outside fold {fold}"
                raise ValueError(
                    f"the training rows{fold_suffix} must hold both classes"
                )

    def fold_fits(self, settings: Hashable) -> list[FitSpec]:
        """Return one cross-validation fit spec per held-out fold."""
        return [FitSpec(settings, fold) for fold in range(self.folds.count)]

    def shared[T](
        self, key: Hashable, factory: Callable[[], AbstractContextManager[T]]
    ) -> T:
        """Return a cached resource that is created on first use and closed with the training set."""
        with self._making[key]:
            if key not in self._shared:
                self._shared[key] = self._opened.enter_context(factory())
            return self._shared[key]

    @property
    def blocks(self) -> BlockDataset:
        """The cached block dataset shared by all learners."""
        return self.shared("blocks", self.pack)

    @property
    def nested_blocks(self) -> BlockDataset:
        """Blocks whose `inner_fold` is a second stratified split, independent of the first."""

        def pack_with_inner_folds() -> BlockDataset:
            inner_folds = plan_stratified_folds(
                self.rows, "row_id", "label", self.folds.count, self.seed + 1
            )
            return self.pack(inner_fold=inner_folds.column)

        return self.shared("nested blocks", pack_with_inner_folds)

    @property
    def digest(self) -> str:
        """A hash of the rows, their folds and the seed, used to avoid reusing stale results."""

        def compute_checksums(block: Block) -> Partials:
            arrays = (block.features, *block.columns.values())
            yield "rows", np.array(
                [zlib.crc32(values.tobytes()) for values in arrays], np.uint64
            )

        checksums = self.shared(
            "checksum",
            lambda: nullcontext(self.blocks.reduce(compute_checksums)["rows"]),
        )
        return hashlib.sha256(checksums).hexdigest()

    def pack(
        self, block_rows: int | None = None, inner_fold: Column | None = None
    ) -> BlockDataset:
        """Pack the data into new blocks of up to roughly `block_rows` rows (default BLOCK_ROWS).

        Blocks contain `label`, `fold`, `inner_fold` (0 unless given) and `draw`, a seeded 32-bit
        random value that depends only on the row id.
        """
        num_shards = max(math.ceil(self.size / (block_rows or BLOCK_ROWS)), 1)
        inner_fold_col = F.lit(0) if inner_fold is None else inner_fold
        sharded_df = self.rows.withColumn("inner_fold", inner_fold_col).selectExpr(
            "row_id",
            "tinyint(label) AS label",
            "smallint(fold) AS fold",
            "smallint(inner_fold) AS inner_fold",
            f"int({seeded_hash(self.seed, 'draw', 'row_id')} >> 32) AS draw",
            f"{seeded_choice(num_shards, self.seed, 'shard', 'row_id')} AS shard",
            *map(quoted, self.scaler.features),
        )
        columns = ["label", "fold", "inner_fold", "draw"]
        return BlockDataset.pack(
            sharded_df, num_shards, self.size, self.scaler.features, columns
        )

    def predict(self, model: Model) -> DataFrame:
        """Return `row_id`, `label` and `fold` with the model's `margin`, `score` and `prediction`."""
        return self._predict([model], "0")

    def predict_out_of_fold(self, models: Sequence[Model]) -> DataFrame:
        """Like `predict`, but score each row with `models[fold]`."""
        return self._predict(models, "fold")

    def _predict(self, models: Sequence[Model], model_index_expr: str) -> DataFrame:
        """Score each row with the selected model. Models with a different scaler need unscaled rows."""
        if all(model.scaler.acts_like(self.scaler) for model in models):
            models = [model.after_scaling() for model in models]
        elif not self.scaler.acts_like(Scaler.identity(self.scaler.features)):
            raise ValueError(
                "these rows were standardized by another scaler than the model's"
            )
        return score_with_selected_model(self.rows, models, model_index_expr).drop(
            *self.scaler.features
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: Any) -> None:
        self._opened.close()
