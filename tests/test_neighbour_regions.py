"""Test per-task data size and shuffle volume in the region-partitioned nearest-neighbour search."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from staycast.operators import neighbours
from staycast.operators.cells import CellTree
from staycast.operators.parcels import pack_batches, unpack_batches
from staycast.operators.vectors import to_arrays
from staycast.plans.preparation import encode_accounts
from staycast.sources.tables import read_table
from tests.test_oversampling import load_reference_features, check_neighbour_recall


def test_row_is_replicated_once_per_remote_region_and_never_to_its_own():
    # Eight leaf cells, one for each sign combination of the first three coordinates.
    tree = CellTree(
        np.array([0, 1, 1, 2, 2, 2, 2, *[-1] * 8]), np.zeros(15), 2 * np.arange(15) + 1
    )
    points = np.column_stack(
        [np.random.default_rng(0).normal(size=(80, 6)), np.full(80, 6), np.arange(80)]
    )
    points[:, 0] = -np.abs(points[:, 0])
    rows = {
        "search_group": [0] * 80,
        "id": list(map(str, range(80))),
        "point": to_arrays(points),
        "region": [0] * 80,
    }
    layout = SimpleNamespace(value=(tree, tree.regions(4)))
    output = pa.Table.from_batches(
        neighbours._search_local_regions([pa.record_batch(rows)], layout, 5, None)
    ).to_pandas()
    remote_queries = output[output.is_visitor]
    local_rows = output[~output.is_visitor]
    assert (
        remote_queries.id.is_unique
        and set(remote_queries.region) == {1}
        and remote_queries.cells.map(len).max() == 4
    )
    distances = np.sort(np.linalg.norm(points[:, None, :6] - points[:, :6], axis=2))[
        local_rows.id.astype(int), 1:6
    ]
    np.testing.assert_allclose(
        [
            [neighbour["distance"] for neighbour in nearest]
            for nearest in local_rows.found
        ],
        distances,
        atol=1e-9,
    )


def test_search_is_exact_across_many_small_regions(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "_ROWS_PER_REGION", 30)
    _, encoded = encode_accounts(read_table(spark, tiny_dir, "accounts"))
    df = encoded.selectExpr("0 AS search_group", "customer_id AS id", "cells")
    actual = neighbours.nearest_neighbours(
        df, search=neighbours.SearchConfig(cell_rows=8)
    ).toPandas()
    assert (
        check_neighbour_recall(
            actual.rename(columns={"id": "customer_id"}),
            load_reference_features(tiny_dir),
        )
        == 1
    )


def test_region_is_searched_in_bounded_batches(monkeypatch):
    tree = CellTree(np.array([0, -1, -1]), np.zeros(3), np.array([1, 0, 0]))
    points = np.column_stack(
        [np.random.default_rng(1).normal(size=(90, 6)), np.full(90, 6), np.arange(90)]
    )
    rows = {
        "search_group": [0] * 90,
        "id": list(map(str, range(90))),
        "point": to_arrays(points),
        "region": [0] * 90,
    }
    layout = SimpleNamespace(value=(tree, tree.regions(2)))
    [single_batch] = neighbours._search_local_regions(
        [pa.record_batch(rows)], layout, 5, 12
    )
    monkeypatch.setattr(neighbours, "_ROWS_AT_ONCE", 16)
    batches = list(
        neighbours._search_local_regions([pa.record_batch(rows)], layout, 5, 12)
    )
    assert max(map(len, batches)) == 16
    assert pa.Table.from_batches(batches).to_pylist() == single_batch.to_pylist()


def test_ranking_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_ROWS_PER_RANKING", 10)
    features_expr = (
        "map_from_arrays(sequence(0, 6), array(double(id), 0, 0, 0, 0, 0, 1)) AS cells"
    )
    df = spark.range(200).selectExpr(
        "0 AS search_group", "string(id) AS id", features_expr
    )
    actual = neighbours.nearest_neighbours(
        df, search=neighbours.SearchConfig(cell_rows=16)
    )
    assert actual.rdd.getNumPartitions() == 20
    assert [row.distance for row in actual.collect() if row.id == "100"] == [
        1,
        1,
        2,
        2,
        3,
    ]


def test_pack_batches_groups_by_region_and_compresses():
    rows = pa.record_batch(
        {
            "region": np.arange(3000) % 3,
            "id": np.arange(3000),
            "point": [[1.0] * 23] * 3000,
        }
    )
    packed_batches = list(pack_batches([rows[:1000], rows[:0], rows[1000:]], "region"))
    assert [batch["region"].to_pylist() for batch in packed_batches] == [[0], [1], [2]]
    assert sum(batch.nbytes for batch in packed_batches) < rows.nbytes / 4
    assert pa.Table.from_batches(unpack_batches(packed_batches)).equals(
        pa.table(rows).sort_by("region")
    )
