"""k-nearest-neighbour search without a cross join.

Rows are partitioned into cells of bounded size. Each row first searches its own (home) cell, and the distance to its
k-th neighbour there becomes its search radius, ``reach``. It then probes only the cells within that radius.
Denser data needs fewer probes; a row with enough exact duplicates in its home cell probes no other cell.
In an exact search the number of probes still grows with the data. A probe limit keeps the work per row constant.

Adjacent cells form a region of bounded size, processed by one task. Probes within a region need no shuffle. A row is
shuffled to another region only once, however many cells it probes there, as part of a compressed Arrow batch.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from staycast.operators.cells import CATEGORIES, N_NUMERIC, NUMBERS, fit_cell_tree
from staycast.operators.frames import aggregate
from staycast.operators.ordered import top_n_per_group
from staycast.operators.parcels import pack_batches, unpack_batches
from staycast.operators.sampling import random_uniform
from staycast.operators.vectors import chunk_by_size, split_batches_by_key, to_matrix
from staycast.runtime import SEED, ship_package, shuffle_partitions

DEFAULT_NEIGHBOURS = 5


class SearchConfig(NamedTuple):
    """Cell size and the maximum number of cells a row may probe, including its home cell (None for no limit)."""

    cell_rows: int
    probes: int | None = None


EXACT_SEARCH = SearchConfig(cell_rows=1024)
APPROXIMATE_SEARCH = SearchConfig(cell_rows=512, probes=12)

_ROWS_PER_REGION = 32_000
_ROWS_PER_RANKING = 200_000
_ROWS_AT_ONCE = 1 << 10
_PROBES_PER_BATCH = 1 << 15
_PAIRS_PER_CHUNK = 1 << 17
# Round distances to this many decimals so that floating-point noise does not break ties.
_DECIMALS = 10

_PROBE_SCHEMA = (
    "search_group int, id string, point array<double>, reach double, region int, is_visitor boolean, "
    "cells array<int>, found array<struct<neighbour_id: string, distance: double>>"
)
_PACKED_BATCH_SCHEMA = "region int, is_visitor boolean, parcel binary"
_NEIGHBOUR_LIST_TYPE = pa.list_(
    pa.struct({"neighbour_id": pa.string(), "distance": pa.float64()})
)
_PAIR_SCHEMA = "search_group int, id string, neighbour_id string, distance double"


def nearest_neighbours(
    rows: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    search: SearchConfig = EXACT_SEARCH,
    group_sizes: dict[int, int] | None = None,
) -> DataFrame:
    """Find each row's ``k`` nearest other rows in its group: ``neighbour_id``, ``distance``, ``neighbour_rank``.

    ``rows`` must have a small integer ``search_group``, an ``id`` unique within the group, and sparse features in
    ``cells``. A search with a probe limit may miss a neighbour, but the distances it returns are exact.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if group_sizes is None:
        group_sizes = dict(aggregate(rows, ["search_group"], size="count(*)").collect())
    numeric_expr = f"slice(map_values(cells), 1, {N_NUMERIC})"
    categorical_expr = f"slice(map_keys(cells), {N_NUMERIC + 1}, size(cells))"
    point_expr = f"concat({numeric_expr}, {categorical_expr}, array({random_uniform('copies', SEED, 'id')}))"
    points_df = rows.selectExpr("search_group", "id", f"{point_expr} AS point")
    tree = fit_cell_tree(points_df, group_sizes, search.cell_rows)
    n_cells = np.count_nonzero(tree.column < 0)
    parallelism = int(min(spark.sparkContext.defaultParallelism, n_cells))
    n_regions = parallelism * max(
        math.ceil(sum(group_sizes.values()) / parallelism / _ROWS_PER_REGION), 1
    )
    layout = spark.sparkContext.broadcast(
        (tree, tree.regions(math.ceil(n_cells / n_regions)))
    )

    @arrow_udf("int")
    def assign_region(point: pa.Array, group: pa.Array) -> pa.Array:
        cell_tree, cell_to_region = layout.value
        return pa.array(
            cell_to_region[cell_tree.locate(to_matrix(point), group.to_numpy())]
        )

    partitioned_df = points_df.withColumn(
        "region", assign_region("point", "search_group")
    ).repartitionById(n_regions, "region")
    search_local = partial(
        _search_local_regions, layout=layout, k=k, probes=search.probes
    )
    partitioned_df = partitioned_df.sortWithinPartitions("region")
    if n_cells < len(tree.column):
        packed_df = partitioned_df.mapInArrow(
            lambda rows: pack_batches(search_local(rows), "region", "is_visitor"),
            _PACKED_BATCH_SCHEMA,
        )
        shuffled_df = packed_df.repartitionById(
            n_regions, "region"
        ).sortWithinPartitions("region", "is_visitor")
        pairs_df = shuffled_df.mapInArrow(
            lambda batches: _search_remote_regions(unpack_batches(batches), k),
            _PAIR_SCHEMA,
        )
    else:
        pairs_df = partitioned_df.mapInArrow(search_local, _PROBE_SCHEMA).selectExpr(
            "search_group", "id", "inline(found)"
        )
    pairs_df = repartition_by_row_key(pairs_df, sum(group_sizes.values()))
    return top_n_per_group(
        pairs_df,
        ["id", "search_group"],
        ["distance", "neighbour_id"],
        k,
        "neighbour_rank",
    )


def repartition_by_row_key(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by ``id`` and ``search_group`` to match the search output, scaling partitions with ``n_rows``."""
    n_partitions = max(
        shuffle_partitions(df.sparkSession), math.ceil(n_rows / _ROWS_PER_RANKING)
    )
    return df.repartition(n_partitions, "id", "search_group")


class _CellIndex:
    """Search index for one cell. Keeps the first k + 1 of any exact duplicates, as the rest cannot be neighbours."""

    def __init__(self, cell: pa.Table, k: int):
        cell = cell.sort_by("id")
        points = to_matrix(cell["point"])
        order = np.lexsort(points[:, :-1].T)
        duplicate_idx = order[k + 1 :][
            (points[order[k + 1 :], :-1] == points[order[: -k - 1], :-1]).all(axis=1)
        ]
        keep_idx = np.delete(np.arange(len(points)), duplicate_idx)
        self.k = k
        self.ids = cell["id"].take(keep_idx).combine_chunks()
        self.points = points[keep_idx]
        self.center = np.median(self.points[:, NUMBERS], axis=0)
        has_category = (
            np.bincount(self.points[:, CATEGORIES].astype(np.intp).ravel()) > 0
        )
        self.width = N_NUMERIC + np.count_nonzero(has_category) + 1
        self.column_of = np.append(
            np.where(has_category, N_NUMERIC + np.cumsum(has_category) - 1, -1), -1
        )
        self.dense = self._dense(self.points)
        self.half_norms = (self.dense**2).sum(axis=1) / 2

    def _dense(self, points: np.ndarray) -> np.ndarray:
        """Convert points to dense feature vectors. Categories absent from this cell map to the last column."""
        dense = np.zeros((len(points), self.width))
        dense[:, NUMBERS] = points[:, NUMBERS] - self.center
        np.put_along_axis(
            dense,
            self.column_of.take(points[:, CATEGORIES].astype(np.intp), mode="clip"),
            1,
            axis=1,
        )
        return dense

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, neighbour index and distance for each point's ``k`` nearest other rows, nearest first."""
        query_idx, candidate_idx = self._shortlist(points)
        queries = points[query_idx]
        candidates = self.points[candidate_idx]
        numeric_sq_dist = ((queries[:, NUMBERS] - candidates[:, NUMBERS]) ** 2).sum(
            axis=1
        )
        distance = np.sqrt(
            numeric_sq_dist
            + 2 * (queries[:, CATEGORIES] != candidates[:, CATEGORIES]).sum(axis=1)
        ).round(_DECIMALS)
        order = np.lexsort((candidate_idx, distance, query_idx))
        order = order[(queries != candidates).any(axis=1)[order]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return query_idx[top_k], candidate_idx[top_k], distance[top_k]

    def _shortlist(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select candidates for exact re-ranking: the top k + 1 by matrix product, plus any within rounding error."""
        n_indexed = len(self.points)
        kth = min(self.k, n_indexed - 1)
        chunk_size = max(_PAIRS_PER_CHUNK // n_indexed, 1)
        flat_indices = []
        for start in range(0, len(points), chunk_size):
            dense = self._dense(points[start : start + chunk_size])
            scores = self.half_norms - dense @ self.dense.T
            threshold = np.partition(scores, kth, axis=1)[:, kth]
            threshold += 1e-12 * (np.abs(threshold) + (dense**2).sum(axis=1))
            flat_indices.append(
                np.flatnonzero(scores <= threshold[:, None]) + start * n_indexed
            )
        return np.divmod(np.concatenate(flat_indices), n_indexed)


class _RegionIndex:
    """Search index for the cells of one region. Pair tables have ``row``, ``neighbour_id`` and ``distance`` columns."""

    def __init__(self, rows: pa.Table, home_cells: np.ndarray, k: int):
        self.k = k
        self.hosts = {
            cell: _CellIndex(rows.take(indices), k)
            for cell, indices in _group_indices_by_cell(home_cells)
        }

    def search(
        self, points: np.ndarray, reach: np.ndarray, row: np.ndarray, cell: np.ndarray
    ) -> pa.Table:
        """Probe ``cell[i]`` with point ``row[i]`` and return each row's top ``k`` pairs within its search radius."""
        matches = [(row[:0], pa.array([], pa.string()), reach[:0])]
        for cell_id, probe_idx in _group_indices_by_cell(cell):
            query_rows = row[probe_idx]
            cell_index = self.hosts[cell_id]
            query_idx, neighbour_idx, distance = cell_index.nearest(points[query_rows])
            in_radius = distance < reach[query_rows[query_idx]]
            matches.append(
                (
                    query_rows[query_idx[in_radius]],
                    cell_index.ids.take(neighbour_idx[in_radius]),
                    distance[in_radius],
                )
            )
        rows, ids, distances = zip(*matches)
        ids = pa.concat_arrays([chunk.cast(pa.string()) for chunk in ids])
        return self.best(
            pa.table(
                {
                    "row": np.hstack(rows),
                    "neighbour_id": ids,
                    "distance": np.hstack(distances),
                }
            )
        )

    def best(self, *pairs: pa.Table) -> pa.Table:
        """Merge pair tables and keep each row's ``k`` nearest pairs, sorted by row and distance."""
        pairs = pa.concat_tables(pairs).sort_by(
            [(name, "ascending") for name in ("row", "distance", "neighbour_id")]
        )
        row = pairs["row"].to_numpy()
        return pairs.filter(np.arange(len(row)) - np.searchsorted(row, row) < self.k)


def _search_local_regions(
    batches: Iterator[pa.RecordBatch], layout: Broadcast, k: int, probes: int | None
) -> Iterator[pa.RecordBatch]:
    """Search each row's own region, yielding local matches in ``found`` and remote queries with ``cells`` to probe."""
    tree, cell_to_region = layout.value
    find_probe_cells = (
        partial(tree.nearest_cells, count=probes) if probes else tree.cells_within
    )

    def search_batch(
        region_id: int,
        region_index: _RegionIndex,
        rows: pa.Table,
        home_cells: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        points = to_matrix(rows["point"])
        group = rows["search_group"].to_numpy()
        row_indices = np.arange(len(rows))
        reach = np.full(len(rows), np.inf)
        top_k = region_index.search(points, reach, row_indices, home_cells)
        ends = np.searchsorted(top_k["row"].to_numpy(), row_indices, side="right")
        has_k_neighbours = np.diff(ends, prepend=0) == k
        reach[has_k_neighbours] = top_k["distance"].to_numpy()[
            ends[has_k_neighbours] - 1
        ]
        for chunks in chunk_by_size(
            find_probe_cells(points, group, reach),
            lambda chunk: len(chunk[0]),
            _PROBES_PER_BATCH,
        ):
            row, cell = map(np.concatenate, zip(*chunks))
            if (is_remote := cell_to_region[cell] != region_id).any():
                yield _build_probe_batch(
                    rows, reach, row[is_remote], cell[is_remote], cell_to_region
                )
            is_local_probe = ~is_remote & (cell != home_cells[row])
            top_k = region_index.best(
                top_k,
                region_index.search(
                    points, reach, row[is_local_probe], cell[is_local_probe]
                ),
            )
        entries = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in top_k.columns[1:]],
            top_k.column_names[1:],
        )
        offsets = np.searchsorted(
            top_k["row"].to_numpy(), np.arange(len(rows) + 1)
        ).astype(np.int32)
        yield _build_probe_batch(
            rows,
            reach,
            row_indices,
            home_cells,
            cell_to_region,
            pa.ListArray.from_arrays(offsets, entries),
        )

    for region_id, region_batches in groupby(
        split_batches_by_key(batches, "region"),
        lambda batch: batch["region"][0].as_py(),
    ):
        region_rows = pa.Table.from_batches(region_batches).combine_chunks()
        cell_ids = tree.locate(
            to_matrix(region_rows["point"]), region_rows["search_group"].to_numpy()
        )
        region_index = _RegionIndex(region_rows, cell_ids, k)
        for indices in np.split(
            np.argsort(cell_ids, kind="stable"),
            range(_ROWS_AT_ONCE, len(cell_ids), _ROWS_AT_ONCE),
        ):
            yield from search_batch(
                region_id, region_index, region_rows.take(indices), cell_ids[indices]
            )


def _build_probe_batch(
    rows: pa.Table,
    reach: np.ndarray,
    row: np.ndarray,
    cell: np.ndarray,
    cell_to_region: np.ndarray,
    found: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build one record per row and region, listing its cells there. Only local records have ``found`` set."""
    region_row_key = cell_to_region[cell].astype(np.int64) * len(rows) + row
    order = np.argsort(region_row_key, kind="stable")
    cell = cell[order].astype(np.int32)
    starts = _group_start_indices(region_row_key[order])
    row = row[order[starts]]
    columns = {
        name: rows[name].take(row).combine_chunks()
        for name in ("search_group", "id", "point")
    }
    columns |= {
        "reach": reach[row],
        "region": cell_to_region[cell[starts]],
        "is_visitor": np.full(len(row), found is None),
    }
    columns["cells"] = pa.ListArray.from_arrays(
        np.append(starts, len(cell)).astype(np.int32), cell
    )
    return pa.record_batch(
        columns
        | {
            "found": (
                pa.nulls(len(row), _NEIGHBOUR_LIST_TYPE) if found is None else found
            )
        }
    )


def _search_remote_regions(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield local and remote matches. A region's own rows arrive first and are buffered; remote queries are streamed."""
    region_id = None
    local_batches = []
    region_index = None
    for batch in split_batches_by_key(batches, "region", "is_visitor"):
        if batch["region"][0].as_py() != region_id:
            region_id = batch["region"][0].as_py()
            local_batches = []
            region_index = None
        if batch["is_visitor"][0].as_py():
            if region_index is None:
                region_rows = pa.Table.from_batches(local_batches).combine_chunks()
                region_index = _RegionIndex(
                    region_rows, to_matrix(region_rows["cells"])[:, 0], k
                )
                local_batches = []
            probes = (
                _list_parent_indices(batch["cells"]),
                batch["cells"].flatten().to_numpy(),
            )
            row, *neighbour_columns = region_index.search(
                to_matrix(batch["point"]), batch["reach"].to_numpy(), *probes
            ).columns
        else:
            local_batches.append(batch.select(["id", "point", "cells"]))
            row, neighbour_columns = (
                _list_parent_indices(batch["found"]),
                batch["found"].flatten().flatten(),
            )
        key_columns = [batch[name].take(row) for name in ("search_group", "id")]
        yield from pa.table(
            [*key_columns, *neighbour_columns],
            ["search_group", "id", "neighbour_id", "distance"],
        ).to_batches()


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each list element."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _group_indices_by_cell(cell: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct cell ID with the indices at which it occurs."""
    order = np.argsort(cell, kind="stable")
    starts = _group_start_indices(cell[order])
    return zip(cell[order[starts]].tolist(), np.split(order, starts[1:]))


def _group_start_indices(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))
