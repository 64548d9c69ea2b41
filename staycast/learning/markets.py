"""Fit a preprocessor and logistic regression models per market, sharing scans across all markets.

Every step is a grouped aggregation or a join, so large markets scale across tasks. Feature indices are global;
each market keeps the subset that occurs in its accounts, in the same order.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.functions.scalars import text
from staycast.learning.examples import ROWS_PER_PARTITION, class_weights
from staycast.learning.fitting import (
    SYNTHETIC_PART_OF_ALL,
    on_all_accounts,
    without_fold,
)
from staycast.learning.logistic import Problem, solve
from staycast.learning.settings import Logistic
from staycast.models.classifiers import LinearModel
from staycast.models.feature_index import Indicators, sparse_features_expr
from staycast.models.preprocessor import MAX_MODEL_PARAMETERS
from staycast.operators.frames import aggregate, derive, over, project, stack
from staycast.operators.inputs import impute_total_charges
from staycast.operators.ordered import add_row_numbers
from staycast.operators.oversampling import LabelCounts, interpolate_minority_rows
from staycast.operators.quantiles import grouped_medians
from staycast.operators.sampling import NUM_FOLDS, random_bits
from staycast.runtime import (
    SEED,
    run_concurrently,
    materialize,
    ship_package,
    shuffle_partitions,
)
from staycast.schema import NUMERIC_INPUTS
from staycast.sources.tables import collect_bounded, local_table

# Sentinel ``fold`` value for the model refit on all folds.
REFIT_FOLD = -1

_FITTED_MODEL_SCHEMA = "market_no int, fold int, intercept double, feature_nos array<int>, weights array<double>"
_ROWS_PER_BATCH = 10_000


def _scaling_stats_expr(name: str) -> str:
    """Build the aggregate for a column's scaling statistics. Constant or all-null columns scale to exactly zero."""
    has_variance = f"min({name}) < max({name})"
    center = f"coalesce(IF({has_variance}, avg({name}), min({name})), 0D)"
    return f"struct({center} AS center, coalesce(IF({has_variance}, nullifzero(stddev_pop({name})), NULL), 1D) AS spread)"


@dataclass(frozen=True)
class MarketFeatures:
    """Materialized ``rows`` with ``fold`` and ``cells``, and per-market ``features`` in ``saved_features`` format."""

    rows: DataFrame
    features: DataFrame

    @classmethod
    def fit(cls, inputs: DataFrame, seed: int = SEED) -> Self:
        """Fit and apply a preprocessor per ``market_no`` on materialized inputs, and assign stratified folds."""

        def fit_scalers() -> DataFrame:
            medians = materialize(grouped_medians(inputs, "market_no", "total_charges"))
            imputed = inputs.join(medians, "market_no", "left")
            imputed = impute_total_charges(
                derive(imputed, median="coalesce(median, 0D)"), "median"
            )
            stats_exprs = {
                f"{name}_scale": _scaling_stats_expr(name) for name in NUMERIC_INPUTS
            }
            return materialize(
                aggregate(imputed, ["market_no", "median"], **stats_exprs)
            )

        scalers, indicators = run_concurrently(
            inputs.sparkSession, fit_scalers, lambda: Indicators.fit(inputs)
        )
        scaled_exprs = [
            f"coalesce(({name} - {name}_scale.center) / {name}_scale.spread, 0D)"
            for name in NUMERIC_INPUTS
        ]
        encoded = impute_total_charges(
            indicators.locate(inputs).join(scalers, "market_no"), "median"
        )
        random_key = random_bits("fold", seed, "customer_id")
        encoded = project(
            encoded,
            "market_no",
            "customer_id",
            "label",
            cells=sparse_features_expr(scaled_exprs),
            draw=random_key,
        )
        ranked = add_row_numbers(
            encoded, ["market_no"], ["label", "draw", "customer_id"], "turn"
        )
        rows = materialize(
            derive(ranked, fold=f"CAST(turn % {NUM_FOLDS} AS INT)").drop("turn")
        )
        numeric_features = [
            {
                "feature": text(name),
                "feature_no": str(index),
                "source_column": text(name),
                "category": "''",
                "center": f"{name}_scale.center",
                "spread": f"{name}_scale.spread",
                "fill_value": (
                    "median" if name == "total_charges" else f"{name}_scale.center"
                ),
            }
            for index, name in enumerate(NUMERIC_INPUTS)
        ]
        active_features = project(
            rows, "market_no", feature_no="explode(map_keys(cells))"
        ).distinct()
        features = stack(scalers, ["market_no"], numeric_features).unionByName(
            active_features.join(indicators.table, "feature_no")
        )
        return cls(rows, materialize(features))

    def preprocessors(self) -> DataFrame:
        """Return the feature metadata, reindexed from 0 within each market."""
        return derive(
            self.features,
            feature_no=f"row_number() {over(['market_no'], ['feature_no'])} - 1",
        )

    def fit_models(self, learner: Logistic, seed: int = SEED) -> DataFrame:
        """Fit each market's cross-validation models and oversampled refit, returning ``intercept`` and ``weights``.

        Markets that fit in one partition are trained in a single task, and their models are written directly to
        storage. Only the few larger markets use the distributed solver, which takes one scan per iteration.
        """
        counts_df = aggregate(
            self.rows,
            ["market_no"],
            stayed="count_if(label = 0)",
            churned="count_if(label = 1)",
        )
        market_counts = {
            market: LabelCounts(*counts)
            for market, *counts in zip(*counts_df.toArrow().to_pydict().values())
        }
        examples = self._examples(market_counts, seed)
        models = _fit_small_markets(
            examples.where("slices = 1"),
            learner,
            _num_partitions(examples, market_counts),
        )
        if large_markets := {
            market: counts
            for market, counts in market_counts.items()
            if _num_slices(counts) > 1
        }:
            rows = examples.where("slices > 1")
            models = models.union(
                self._fit_large_markets(
                    rows, learner, _num_partitions(examples, large_markets)
                )
            )
        weights = "map_from_arrays(feature_nos, weights)"
        return materialize(
            project(models, "market_no", "fold", "intercept", weights=weights)
        )

    def _examples(self, market_counts: dict[int, LabelCounts], seed: int) -> DataFrame:
        """Union accounts with materialized synthetic rows, adding each market's salt bucket count as ``slices``."""
        markets = [
            (
                key,
                counts.minority_label if counts.shortfall else -1,
                _num_slices(counts),
            )
            for key, counts in market_counts.items()
        ]
        markets = local_table(
            self.rows.sparkSession, markets, "market_no int, rarer int, slices bigint"
        )
        markets = broadcast(materialize(markets))
        minority_rows = derive(
            self.rows.join(markets, "market_no").where("label = rarer"),
            training_set="market_no",
        )
        synthetic = project(
            interpolate_minority_rows(minority_rows, market_counts, seed=seed),
            "label",
            "cells",
            market_no="training_set",
            fold=str(SYNTHETIC_PART_OF_ALL),
            draw=random_bits("row", seed, "base_id", "copy_no"),
        )
        rows = (
            self.rows.drop("customer_id")
            .unionByName(materialize(synthetic))
            .join(markets, "market_no")
        )
        return project(
            rows, "market_no", "slices", "label", "cells", "draw", part="fold"
        )

    def _fit_large_markets(
        self, rows: DataFrame, learner: Logistic, num_partitions: int
    ) -> DataFrame:
        market_counts = defaultdict(lambda: np.zeros((NUM_FOLDS, 2), np.int64))
        counts_df = aggregate(
            rows.where(f"part < {NUM_FOLDS}"),
            ["market_no", "part", "label"],
            size="count(*)",
        )
        for market, fold, label, count in counts_df.collect():
            market_counts[market][fold, label] = count
        features = self.features.where(
            col("market_no").isin(list(market_counts))
        ).select("market_no", "feature_no")
        features = collect_bounded(features, MAX_MODEL_PARAMETERS, "weights")
        features = (
            features.group_by("market_no")
            .aggregate([("feature_no", "list")])
            .to_pydict()
        )
        feature_nos = {
            market: np.sort(indices)
            for market, indices in zip(
                features["market_no"], features["feature_no_list"]
            )
        }
        problems = {
            market: _build_problems(learner, counts, feature_nos[market])
            for market, counts in market_counts.items()
        }
        rows = rows.repartition(num_partitions, "market_no", expr("pmod(draw, slices)"))
        rows = project(
            rows.sortWithinPartitions("market_no", "draw"),
            "label",
            "cells",
            "part",
            group_no="market_no",
        )
        market_models = solve(materialize(rows), problems)
        model_rows = [
            row
            for market, models in market_models.items()
            for row in _build_model_rows(market, feature_nos[market], models)
        ]
        return local_table(rows.sparkSession, model_rows, _FITTED_MODEL_SCHEMA)


def _num_slices(counts: LabelCounts) -> int:
    return (counts.stayed + counts.churned) // ROWS_PER_PARTITION + 1


def _num_partitions(rows: DataFrame, market_counts: dict[int, LabelCounts]) -> int:
    num_rows = sum(
        counts.stayed + counts.churned + counts.shortfall
        for counts in market_counts.values()
    )
    return max(shuffle_partitions(rows.sparkSession), num_rows // ROWS_PER_PARTITION)


def _fit_small_markets(
    rows: DataFrame, learner: Logistic, num_partitions: int
) -> DataFrame:
    ship_package(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_FITTED_MODEL_SCHEMA))

    def fit_market(table: pa.Table) -> pa.Table:
        part = table["part"].to_numpy()
        label = table["label"].to_numpy()
        counts = np.bincount(
            (2 * part + label)[part < NUM_FOLDS], minlength=2 * NUM_FOLDS
        ).reshape(NUM_FOLDS, 2)
        feature_nos = np.unique(pc.list_flatten(table["numbers"]).to_numpy())
        batches = table.sort_by("draw").combine_chunks().to_batches(_ROWS_PER_BATCH)
        models = [
            problem.solved_on(batches)
            for problem in _build_problems(learner, counts, feature_nos)
        ]
        model_rows = _build_model_rows(
            table["market_no"][0].as_py(), feature_nos, models
        )
        return pa.table([list(column) for column in zip(*model_rows)], schema=schema)

    rows = project(
        rows,
        "market_no",
        "part",
        "label",
        "draw",
        numbers="map_keys(cells)",
        values="map_values(cells)",
    )
    return (
        rows.repartition(num_partitions, "market_no")
        .groupBy("market_no")
        .applyInArrow(fit_market, _FITTED_MODEL_SCHEMA)
    )


def _build_model_rows(
    market: int, feature_nos: np.ndarray, models: Sequence[LinearModel]
) -> list[tuple]:
    return [
        (market, fold, model.intercept, feature_nos.tolist(), model.weights.tolist())
        for fold, model in zip((*range(NUM_FOLDS), REFIT_FOLD), models)
    ]


def _build_problems(
    learner: Logistic, counts: np.ndarray, feature_nos: np.ndarray
) -> list[Problem]:
    """Build a market's cross-validation and refit problems from its account counts per fold and label."""
    total = counts.sum(axis=0)
    fits = [
        (without_fold(learner, fold, oversampled=False), total - counts[fold])
        for fold in range(NUM_FOLDS)
    ]
    fits.append((on_all_accounts(learner, oversampled=True), np.full(2, total.max())))
    return [
        Problem.start(spec, class_weights(learner, label_counts), feature_nos)
        for spec, label_counts in fits
    ]


def market_scores(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each row's churn ``probability`` using the model for its market and ``fold``."""
    log_odds = "aggregate(map_entries(cells), intercept, (total, cell) -> total + cell.value * weights[cell.key])"
    scored = derive(
        rows.join(models, ["market_no", "fold"]),
        probability=f"1 / (1 + exp(-{log_odds}))",
    )
    return scored.select("market_no", "customer_id", "label", "fold", "probability")
