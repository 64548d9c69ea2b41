import math

import numpy as np
import pytest

from staycast.llm import jobs
from staycast.llm.top_k import TilingConfig, quantize_embeddings, top_k_join
from staycast.llm.voronoi import CellSummary, Routing
from staycast.sources.tables import local_table
from tests.llm.corpora import collect_sorted_rows
from tests.support import assert_same_rows, query

COLUMNS = ("query_id", "rank", "vec_id", "score")
SMALL_TILES = TilingConfig(pivots=8, group_rows=7, slice_rows=40)


def vectors(spark, rows):
    return local_table(spark, rows, "vec_id bigint, vector array<bigint>").selectExpr(
        "*", "0 id", "0 cell", "0 score"
    )


def brute_force_top_k(queries, data, k: int) -> list[tuple]:
    results = []
    for query_id, query_vector in sorted(queries):
        scores = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize("noise", [0, 3, 200])
def test_matches_brute_force_across_cluster_noise_levels(spark, noise):
    rng = np.random.default_rng(noise)
    centres = rng.integers(-100, 100, (6, 5))[np.maximum(rng.integers(-3, 6, 400), 0)]
    points = centres * rng.integers(1, 3, (400, 1)) + rng.integers(
        -noise, noise + 1, (400, 5)
    )
    data = list(enumerate(points.tolist()))
    result_df = top_k_join(
        vectors(spark, data[::9]), vectors(spark, data), 4, SMALL_TILES
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force_top_k(
        data[::9], data, 4
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [-1, -2, -3]),
        (5, [2**30 + 1, 1]),
        (6, [2**30 + 1, 2]),
        (7, [5, 0]),
    ]
    df = vectors(
        spark, [*valid_rows, valid_rows[2], (None, [1, 1]), (8, None), (9, [1, None])]
    )
    for k in (2, 20):
        result_df = top_k_join(df, df, k, SMALL_TILES)
        assert collect_sorted_rows(result_df, *COLUMNS) == brute_force_top_k(
            valid_rows, [*valid_rows, valid_rows[2]], k
        )


def test_clamps_overflowing_scores_to_bigint_range(spark):
    df = vectors(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    assert collect_sorted_rows(
        top_k_join(df.filter("vec_id = 1"), df, 2), "vec_id", "score"
    ) == [(2, 2**63 - 1), (3, -(2**63))]


def test_routes_vectors_only_to_candidate_query_groups():
    cells = np.arange(2)
    pivots = np.eye(2)
    row_counts = np.array([5, 5])
    radius = np.full(2, 0.1)
    data, queries = (
        CellSummary(cells, pivots, row_counts, radius, np.full(2, bound))
        for bound in (100.0, 90.0)
    )
    routes = Routing.plan(data, queries, 5, 5).groups_in_need(
        np.array([[100, 0], [0, 100], [50, 50], [100, 100]])
    )
    assert list(zip(*routes)) == [(0, 0), (1, 1), (3, 0), (3, 1)]


def test_empty_input_or_single_vector_self_join_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [0])])
    assert all(
        top_k_join(*inputs, 3).isEmpty()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )


def test_quantization_floors_values_and_drops_non_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [1.0, -math.inf]),
        (6, []),
    ]
    result_df = quantize_embeddings(
        local_table(spark, rows, "vec_id bigint, embedding array<float>"), 1024
    )
    assert collect_sorted_rows(result_df, "vec_id", "vector") == [
        (1, [512, -1]),
        (6, []),
    ]


def test_job_matches_reference_sql(spark, large_sample_dir):
    result_df = jobs.nearest_embeddings(spark, large_sample_dir)
    assert_same_rows(result_df, query(jobs.NEAREST_EMBEDDINGS_SQL, large_sample_dir))
