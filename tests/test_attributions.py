"""Test Shapley values against their definition as a sum over all feature subsets."""

import logging
import math
import shutil
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from staycast.models import store
from staycast.models.store import SavedModels
from staycast.plans.importance import attribution_top_features
from tests.odd_tables import generate_tables
from tests.support import query


def shapley_values(players: list, value_fn) -> dict:
    subsets = [
        frozenset(members)
        for size in range(len(players) + 1)
        for members in combinations(players, size)
    ]
    values = {subset: value_fn(subset) for subset in subsets}
    return {
        player: sum(
            (values[subset | {player}] - values[subset])
            / (len(players) * math.comb(len(players) - 1, len(subset)))
            for subset in subsets
            if player not in subset
        )
        for player in players
    }


def expected_value(
    nodes: list[dict], features, known_features: frozenset, node_index: int = 0
):
    """Return the tree's expected output per row, using a cover-weighted average at splits on unknown features."""
    node = nodes[node_index]
    if node.get("feature") is None:
        return np.full(len(features), node["leaf_value"])
    left, right = (
        expected_value(nodes, features, known_features, node[side])
        for side in ("left_child", "right_child")
    )
    if node["feature"] in known_features:
        return np.where(features[node["feature"]] <= node["threshold"], left, right)
    return (
        left * nodes[node["left_child"]]["cover"]
        + right * nodes[node["right_child"]]["cover"]
    ) / node["cover"]


def random_tree(
    rng: np.random.Generator, features: list[str], max_depth: int
) -> list[dict]:
    """Generate an unbalanced tree where features repeat along a path and some thresholds equal a feature value."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"cover": int(rng.integers(1, 50)), "leaf_value": rng.random()})
        if remaining_depth and (node_index == 0 or rng.random() < 0.8):
            right = build_subtree(remaining_depth - 1)
            left = build_subtree(remaining_depth - 1)
            split = {
                "feature": str(rng.choice(features)),
                "threshold": rng.choice([0.0, 0.5, rng.normal()]),
            }
            cover = nodes[left]["cover"] + nodes[right]["cover"]
            nodes[node_index] = split | {
                "left_child": left,
                "right_child": right,
                "cover": cover,
            }
        return node_index

    build_subtree(max_depth)
    return nodes


def test_skips_only_the_oversized_model(spark, tiny_dir, monkeypatch, caplog):
    models = SavedModels.load(spark, tiny_dir).classifiers
    sizes = {name: len(getattr(model, "left", ())) for name, model in models.items()}
    largest = max(sizes, key=sizes.get)
    monkeypatch.setattr(store, "MAX_MODEL_PARAMETERS", sizes[largest] - 1)
    with caplog.at_level(logging.WARNING):
        assert set(
            SavedModels.load(spark, tiny_dir, skip_unusable=True).classifiers
        ) == set(sizes) - {largest}
    assert f"{largest} is too large" in caplog.text


def test_loads_only_linear_model_when_tree_table_is_missing(spark, tiny_dir, tmp_path):
    for name in ("saved_features", "saved_models"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path)
    assert list(
        SavedModels.load(spark, str(tmp_path), skip_unusable=True).classifiers
    ) == ["Logistic_Regression"]
