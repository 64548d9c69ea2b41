"""Save and load a preprocessor and its classifiers as Parquet tables: saved_features, saved_models and saved_trees."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from staycast.functions.scalars import text, string_literals
from staycast.models.classifiers import Classifier, LinearModel, TreeEnsemble
from staycast.models.preprocessor import MAX_MODEL_PARAMETERS, Preprocessor
from staycast.runtime import run_concurrently
from staycast.schema import TABLE_SCHEMAS
from staycast.sources.tables import (
    TooManyRows,
    collect_bounded,
    local_table,
    read_table,
    read_table_or_empty,
    write_table,
)
from staycast.sources.versions import resolve_read_path

log = logging.getLogger(__name__)

# Used for scoring when a job or request does not specify a model.
DEFAULT_MODEL = "Logistic_Regression"

MAX_MODELS = 1_000


class UnusableModelError(ValueError):
    """Raised when a saved model is missing, too large or malformed."""


@dataclass(frozen=True)
class SavedModels:
    preprocessor: Preprocessor
    classifiers: dict[str, Classifier]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        names: Sequence[str] = (),
        family: str | None = None,
        skip_unusable: bool = False,
    ) -> "SavedModels":
        """Load saved models, optionally filtered by name or family."""
        folder = resolve_read_path(spark, folder)
        models_df = read_table(spark, folder, "saved_models")
        if names:
            models_df = models_df.filter(f"model_name IN ({string_literals(names)})")
        if family:
            models_df = models_df.filter(
                f"model_family IN ({string_literals([family])})"
            )
        preprocessor, rows = run_concurrently(
            spark,
            lambda: Preprocessor.load(spark, folder),
            lambda: collect_bounded(models_df, MAX_MODELS, "saved models")
            .sort_by("model_name")
            .to_pylist(),
        )
        if missing_names := set(names) - {row["model_name"] for row in rows}:
            raise UnusableModelError(
                f"No model is saved in {folder} as {', '.join(sorted(missing_names))}."
            )
        if not (rows or family):
            raise UnusableModelError(f"No model is saved in {folder}.")

        def load_model(row: dict) -> Classifier | None:
            try:
                return _load_classifier(spark, folder, row, preprocessor.names)
            except UnusableModelError as exc:
                if not skip_unusable:
                    raise
                log.warning("Skipping a model: %s", exc)
                return None

        classifiers = run_concurrently(
            spark, *[partial(load_model, row) for row in rows]
        )
        return cls(
            preprocessor,
            {
                row["model_name"]: model
                for row, model in zip(rows, classifiers)
                if model
            },
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        feature_names = self.preprocessor.names
        rows = [
            (
                name,
                model.family,
                float(model.intercept),
                _weight_entries(model, feature_names),
            )
            for name, model in self.classifiers.items()
        ]
        run_concurrently(
            spark,
            lambda: write_table(
                self.preprocessor.to_frame(spark).coalesce(1), folder, "saved_features"
            ),
            lambda: write_table(
                local_table(spark, rows, TABLE_SCHEMAS["saved_models"]).coalesce(1),
                folder,
                "saved_models",
            ),
            lambda: write_table(
                self._tree_rows(spark).coalesce(1), folder, "saved_trees"
            ),
        )

    def _tree_rows(self, spark: SparkSession) -> DataFrame:
        tables = [
            pa.table(
                {
                    "model_name": [name] * len(model.roots),
                    "nodes": _serialize_tree_nodes(model, self.preprocessor.names),
                }
            )
            for name, model in self.classifiers.items()
            if isinstance(model, TreeEnsemble)
        ]
        if not tables:
            return local_table(spark, [], TABLE_SCHEMAS["saved_trees"])
        trees = pa.concat_tables(tables)
        return spark.createDataFrame(
            trees.add_column(0, "tree_id", pa.array(range(trees.num_rows), pa.int64()))
        )


def _weight_entries(model: Classifier, names: list[str]) -> list[tuple[str, float]]:
    return (
        list(zip(names, model.weights.tolist()))
        if isinstance(model, LinearModel)
        else []
    )


def _serialize_tree_nodes(model: TreeEnsemble, names: list[str]) -> pa.Array:
    is_leaf = model.is_leaf
    fields = {
        "feature": pa.array(names).take(pa.array(model.feature, mask=is_leaf)),
        "threshold": pa.array(model.threshold, mask=is_leaf),
        "left_child": pa.array(model.left - model.root_of, pa.int32(), mask=is_leaf),
        "right_child": pa.array(model.right - model.root_of, pa.int32(), mask=is_leaf),
        "cover": pa.array(model.cover, pa.int64()),
        "leaf_value": pa.array(model.value, mask=~is_leaf),
    }
    offsets = pa.array(np.append(model.roots, len(is_leaf)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _read_nodes(spark: SparkSession, folder: str, model_name: str) -> pa.Table:
    trees_df = read_table_or_empty(spark, folder, "saved_trees").filter(
        f"model_name = {text(model_name)}"
    )
    nodes_df = trees_df.selectExpr("tree_id", "posexplode(nodes) AS (position, node)")
    try:
        return collect_bounded(
            nodes_df.selectExpr("tree_id", "position", "node.*"),
            MAX_MODEL_PARAMETERS,
            "tree nodes",
        )
    except TooManyRows as exc:
        raise UnusableModelError(
            f"{model_name} is too large to send to every task. {exc}"
        ) from exc


def _load_classifier(
    spark: SparkSession, folder: str, row: dict, names: list[str]
) -> Classifier:
    model_name = row["model_name"]
    family = row["model_family"]
    if family == "linear":
        weights = {entry["feature"]: entry["weight"] for entry in row["weights"]}
        weight_vector = np.array(
            [weights.get(feature) for feature in names], dtype=float
        )
        if len(weights) != len(names) or not np.isfinite(weight_vector).all():
            raise UnusableModelError(
                f"{model_name} does not have one finite weight for each saved feature."
            )
        return LinearModel(row["intercept"], weight_vector)
    if family not in ("forest", "boosted"):
        raise UnusableModelError(f"{model_name} is of the unknown family {family!r}.")
    nodes = _read_nodes(spark, folder, model_name)
    feature_indices = pc.index_in(nodes["feature"], pa.array(names)).fill_null(-1)
    ensemble = TreeEnsemble.from_nodes(
        family, row["intercept"], nodes.append_column("feature_no", feature_indices)
    )
    if not ensemble.is_well_formed:
        raise UnusableModelError(
            f"{model_name} has no well-formed trees over the saved features."
        )
    return ensemble
