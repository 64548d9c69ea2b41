"""Test nearest-neighbour search and SMOTE against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from staycast.operators import cells, oversampling
from staycast.operators.neighbours import (
    APPROXIMATE_SEARCH,
    SearchConfig,
    nearest_neighbours,
)
from staycast.operators.sampling import random_uniform
from staycast.operators.vectors import to_matrix
from staycast.plans.balancing import (
    minority_neighbours,
    minority_neighbours_approx,
    smote_oversample,
    smote_within_folds,
)
from staycast.plans.preparation import encode_accounts
from staycast.sources.tables import read_table
from tests.odd_tables import account
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    run_sql_definition,
    column_to_matrix,
    read_output_table,
)


def load_reference_features(folder: str) -> pd.DataFrame:
    return (
        run_sql_definition("build_feature_store", folder)
        .to_pandas()
        .set_index("customer_id")
    )


def true_distances(
    reference: pd.DataFrame, query_ids, neighbour_ids
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's distance and the distances from its query row to that row's five nearest neighbours."""
    distances = pairwise_distances(column_to_matrix(reference.features))
    query_idx = reference.index.get_indexer(query_ids)
    assert (
        query_idx.min() >= 0 and reference.index.get_indexer(neighbour_ids).min() >= 0
    )
    return (
        distances[query_idx, reference.index.get_indexer(neighbour_ids)],
        np.sort(distances)[:, :5][query_idx],
    )


def check_neighbour_recall(neighbours: pd.DataFrame, reference: pd.DataFrame) -> float:
    """Assert that each row has five distinct neighbours with correct distances, and return the recall."""
    assert (
        len(neighbours)
        == 5 * len(reference)
        == len(neighbours.drop_duplicates(["customer_id", "neighbour_id"]))
    )
    distances, knn_distances = true_distances(
        reference, neighbours.customer_id, neighbours.neighbour_id
    )
    np.testing.assert_allclose(neighbours.distance, distances, atol=1e-8)
    return np.mean(
        np.abs(
            distances
            - knn_distances[np.arange(len(neighbours)), neighbours.neighbour_rank - 1]
        )
        < 1e-8
    )


@pytest.mark.parametrize(("folder", "cell_rows"), [("odd_dir", 4), ("tiny_dir", 32)])
@pytest.mark.parametrize("probes", [None, 1000])
def test_neighbour_search_is_exact_across_many_cells(
    spark, request, folder, cell_rows, probes
):
    folder = request.getfixturevalue(folder)
    reference, (_, encoded_df) = load_reference_features(folder), encode_accounts(
        read_table(spark, folder, "accounts")
    )
    input_df = encoded_df.selectExpr(
        "label AS search_group", "customer_id AS id", "cells"
    )
    neighbours = nearest_neighbours(
        input_df, search=SearchConfig(cell_rows, probes)
    ).toPandas()
    for label, group in neighbours.rename(columns={"id": "customer_id"}).groupby(
        "search_group"
    ):
        assert check_neighbour_recall(group, reference[reference.label == label]) == 1


def test_approximate_search_comparisons_per_row_stay_bounded_at_16x_scale(spark):
    def comparisons_per_row(n_rows: int) -> float:
        random_exprs = [random_uniform("test", axis, "id") for axis in range(23)]
        category_exprs = [
            f"{6 + 2 * i} + round({expr})" for i, expr in enumerate(random_exprs[6:-1])
        ]
        point_expr = f"array({', '.join([*random_exprs[:6], *category_exprs, random_exprs[-1]])})"
        points_df = spark.range(n_rows).selectExpr(
            "0 AS search_group", "id", f"{point_expr} AS point"
        )
        tree = cells.fit_cell_tree(points_df, {0: n_rows}, APPROXIMATE_SEARCH.cell_rows)
        matrix = to_matrix(points_df.toArrow()["point"])
        [(_, probed_cells)] = tree.nearest_cells(
            matrix[:2000],
            np.zeros(2000),
            np.full(2000, np.inf),
            APPROXIMATE_SEARCH.probes,
        )
        return (
            np.bincount(tree.locate(matrix, np.zeros(n_rows)))[probed_cells].sum()
            / 2000
        )

    assert (
        comparisons_per_row(200_000)
        < 1.15 * comparisons_per_row(12_500)
        < APPROXIMATE_SEARCH.probes * APPROXIMATE_SEARCH.cell_rows
    )


def test_approximate_search_recall_on_large_sample(spark, large_sample_dir):
    minority = load_reference_features(large_sample_dir).query("label == 1")
    neighbours = minority_neighbours_approx(spark, large_sample_dir).toPandas()
    features = column_to_matrix(minority.features)
    kth_distances = {
        customer_id: np.sort(np.linalg.norm(features - vector, axis=1))[5]
        for customer_id, vector in minority.features[::50].items()
    }
    sampled = neighbours[neighbours.customer_id.isin(kth_distances)]
    assert (
        len(neighbours) == 5 * len(minority)
        and np.mean(sampled.distance <= sampled.customer_id.map(kth_distances) + 1e-8)
        >= 0.9
    )


def test_cell_size_is_bounded_with_duplicates_and_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELLS_PER_TASK", 8)
    numeric_exprs = [
        f"IF(id % 3 = 0, 0D, {random_uniform('test', axis, 'id')})" for axis in range(6)
    ]
    point_expr = f"array({', '.join(numeric_exprs)}, 6 + id % 3, {random_uniform('copies', 0, 'id')})"
    points_df = spark.range(20_000).selectExpr(
        "0 AS search_group", "id", f"{point_expr} AS point"
    )
    cell_sizes_df = (
        cells.assign_cells(
            points_df, cells.fit_cell_tree(points_df, {0: 20_000}, cell_rows=100)
        )
        .groupBy("cell")
        .count()
    )
    assert cell_sizes_df.toPandas()["count"].max() <= 200


@pytest.mark.parametrize(
    ("job", "least_share"),
    [(minority_neighbours, 1.0), (minority_neighbours_approx, 0.9)],
)
def test_minority_class_neighbours_meet_minimum_recall(
    spark, sample_dir, job, least_share
):
    assert (
        check_neighbour_recall(
            job(spark, sample_dir).toPandas(),
            load_reference_features(sample_dir).query("label == 1"),
        )
        >= least_share
    )


@pytest.mark.parametrize(
    "churned, n_pairs, n_synthetic",
    [(0, 0, 0), (1, 0, 0), (3, 6, 4), (5, 20, 0), (8, 2, 6)],
)
def test_neighbour_and_synthetic_counts_for_small_classes(
    spark, make_dir, churned, n_pairs, n_synthetic
):
    folder = make_dir(
        accounts=[
            account(str(n), tenure=n, churn="Yes" if n < churned else "No")
            for n in range(10)
        ]
    )
    assert minority_neighbours(spark, folder).count() == n_pairs
    assert smote_oversample(spark, folder).count() == 10 + n_synthetic


def check_synthetic_rows(synthetic: pd.DataFrame, training: pd.DataFrame) -> None:
    class_counts = training.label.value_counts()
    minority = training[training.label == class_counts.idxmin()]
    assert len(synthetic) == class_counts.max() - class_counts.min()
    assert (synthetic.label == class_counts.idxmin()).all()
    assert (synthetic.groupby("base_id").copy_no.rank() == synthetic.copy_no).all()
    assert synthetic.gap.between(0, 1, inclusive="left").all()
    distances, knn_distances = true_distances(
        minority, synthetic.base_id, synthetic.neighbour_id
    )
    assert (distances <= knn_distances[:, -1] + 1e-8).all()
    base, neighbour = (
        column_to_matrix(minority.features[ids])
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    interpolated = base + synthetic.gap.to_numpy()[:, None] * (neighbour - base)
    np.testing.assert_allclose(
        column_to_matrix(synthetic.features), interpolated, atol=1e-9
    )


def test_smote_preserves_original_rows_and_interpolates_between_neighbours(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(oversampling, "_RANGE_ROWS", 2)
    reference = load_reference_features(odd_dir)
    balanced = smote_oversample(spark, odd_dir).toPandas()
    originals = (
        balanced[balanced.copy_no == 0].set_index("base_id").loc[reference.index]
    )
    np.testing.assert_allclose(
        column_to_matrix(originals.features),
        column_to_matrix(reference.features),
        atol=1e-9,
    )
    check_synthetic_rows(balanced[balanced.copy_no > 0], reference)


def test_smote_sampling_is_uniform_and_deterministic_across_query_plans(
    spark, sample_dir, request
):
    balanced_df = smote_oversample(spark, sample_dir)
    minority = load_reference_features(sample_dir).query("label == 1")
    synthetic = balanced_df.where("copy_no > 0").toPandas()
    distances, knn_distances = true_distances(
        minority, synthetic.base_id, synthetic.neighbour_id
    )
    ranks = np.abs(knn_distances - distances[:, None]).argmin(axis=1)
    assert np.bincount(ranks) / len(ranks) == pytest.approx([0.2] * 5, abs=0.03)
    assert np.histogram(synthetic.gap, 5, (0, 1))[0] / len(synthetic) == pytest.approx(
        [0.2] * 5, abs=0.03
    )
    unsampled_fraction = 1 - synthetic.base_id.nunique() / len(minority)
    assert unsampled_fraction == pytest.approx(
        np.exp(-len(synthetic) / len(minority)), abs=0.03
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(smote_oversample(spark, sample_dir), balanced_df)


def test_smote_within_folds_does_not_leak_test_accounts(spark, odd_dir, out_dir):
    reference = load_reference_features(odd_dir)
    result_df = smote_within_folds(spark, odd_dir, out_dir)
    stored = read_output_table(spark, out_dir, "fold_features").toPandas()
    assert result_df.count() == len(stored)
    assert sorted(stored[stored.row_role == "test"].base_id) == sorted(reference.index)
    for _, split in stored.groupby("held_out_fold"):
        assert sorted(split[split.copy_no == 0].base_id) == sorted(reference.index)
        training = reference.loc[split[split.row_role == "train"].base_id]
        check_synthetic_rows(split[split.row_role == "synthetic"], training)
