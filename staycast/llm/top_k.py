"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Queries and data are partitioned by the same pivots. Data cell summaries give each query cell a lower bound on its top-k
scores. A data row is replicated only to query groups whose bound it could meet, and each cogroup is scored with a
matrix product. Only the pivot sample and the summaries, all bounded by the pivot count, are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from staycast.llm.arrays import segment_ids, concat_ranges
from staycast.llm.frames import sample_by_hash
from staycast.llm.voronoi import (
    CellSummary,
    Routing,
    CellRepresentatives,
    choose_pivots,
    locate,
    to_padded_matrix,
)
from staycast.operators.frames import aggregate, project
from staycast.operators.ordered import first_rows, top_n_per_group
from staycast.runtime import materialize, ship_package
from staycast.sources.tables import local_table

_SAMPLE_PER_PIVOT = 32
_ROWS_AT_ONCE = 256
_ROW_SCHEMA = "id bigint, vector array<bigint>, draw bigint"
_LOCATED_SCHEMA = f"{_ROW_SCHEMA}, cell bigint, angle double, norm double"
_ROUTED_SCHEMA = f"{_ROW_SCHEMA}, group_no bigint, slice_no bigint"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the join. They affect performance but never the result."""

    pivots: int = 256
    group_rows: int = 16_384
    slice_rows: int = 16_384


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector`` as ``floor(scale * x)``, dropping embeddings with null or non-finite values."""
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return project(
        embeddings.filter(is_finite),
        "vec_id",
        vector=f"transform(embedding, x -> floor({scale} * double(x)))",
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    return project(
        valid_df,
        id="bigint(vec_id)",
        vector="CAST(vector AS array<bigint>)",
        draw="xxhash64(vec_id)",
    )


def _map_vectors(
    rows: DataFrame, width: int, func: Callable, columns: str
) -> DataFrame:
    """Apply ``func`` to small batches of rows and their vector matrix, to bound memory per pivot or group."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                chunk = batch.slice(start, _ROWS_AT_ONCE)
                yield func(chunk, to_padded_matrix(chunk["vector"], width))

    return rows.mapInArrow(map_batches, columns)


def _build_vector_batch(rows: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: rows[name] for name in ("id", "vector", "draw")} | columns
    )


def _locate_data(
    pivots: np.ndarray, rows: pa.RecordBatch, vectors: np.ndarray
) -> pa.RecordBatch:
    return _build_vector_batch(rows, **locate(vectors, pivots))


def _locate_queries(
    pivots: np.ndarray,
    witnesses: CellRepresentatives,
    k: int,
    rows: pa.RecordBatch,
    vectors: np.ndarray,
) -> pa.RecordBatch:
    return _build_vector_batch(
        rows,
        **locate(vectors, pivots),
        floor=witnesses.floors(rows["id"].to_numpy(), vectors, k),
    )


def _route_data(
    routing: Routing, rows: pa.RecordBatch, vectors: np.ndarray
) -> pa.RecordBatch:
    row_idx, groups = routing.groups_in_need(vectors)
    return _build_vector_batch(
        rows.take(row_idx),
        group_no=groups,
        slice_no=rows["draw"].to_numpy()[row_idx] % routing.slices[groups],
    )


def _route_queries(
    routing: Routing, rows: pa.RecordBatch, _: np.ndarray
) -> pa.RecordBatch:
    groups = routing.group_of_queries(rows["cell"].to_numpy(), rows["draw"].to_numpy())
    row_idx = segment_ids(routing.slices[groups])
    return _build_vector_batch(
        rows.take(row_idx),
        group_no=groups[row_idx],
        slice_no=concat_ranges(np.zeros_like(groups), routing.slices[groups]),
    )


def _summarize_cells(
    assigned_df: DataFrame, pivots: np.ndarray, bound_expr: str
) -> CellSummary:
    table = (
        aggregate(
            assigned_df,
            ["cell"],
            rows="count(*)",
            radius="max(angle)",
            bound=bound_expr,
        )
        .toArrow()
        .sort_by("cell")
    )
    cells, *stats = (column.to_numpy() for column in table.columns)
    return CellSummary(cells, pivots[cells], *stats)


def _compute_local_top_k(
    k: int, width: int, queries: pa.Table, data: pa.Table
) -> pa.Table:
    """Return the top ``k`` matches within one data slice for each query in a group."""
    data = data.sort_by("id")
    query_matrix, data_matrix = (
        to_padded_matrix(table["vector"], width) for table in (queries, data)
    )
    score_bound = (
        np.prod(
            [
                np.abs(matrix.astype(float)).max(initial=0)
                for matrix in (query_matrix, data_matrix)
            ]
        )
        * width
    )
    exact_dtype = float if score_bound < 2**53 else object
    query_ids, vec_ids, data_matrix = (
        queries["id"].to_numpy(),
        data["id"].to_numpy(),
        data_matrix.T.astype(exact_dtype),
    )
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries) if len(data) else 0, _ROWS_AT_ONCE):
        chunk = slice(start, start + _ROWS_AT_ONCE)
        is_self_match = query_ids[chunk, None] == vec_ids
        scores = np.where(
            is_self_match,
            -np.inf,
            query_matrix[chunk].astype(exact_dtype) @ data_matrix,
        )
        kth_score = np.partition(scores, -min(k, len(data)), axis=1)[
            :, [-min(k, len(data))]
        ]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        is_tied &= np.cumsum(is_tied, axis=1, dtype=np.int32) <= k - is_above.sum(
            axis=1, keepdims=True
        )
        query_idx, data_idx = np.nonzero((is_above | is_tied) & ~is_self_match)
        top_scores = np.clip(
            scores[query_idx, data_idx], _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)
        results.append(
            np.array([query_ids[chunk][query_idx], vec_ids[data_idx], top_scores])
        )
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def top_k_join(
    queries: DataFrame, data: DataFrame, k: int, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each query's top ``k`` data rows by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and an integer ``vector``. Self-matches are excluded, ties go to the smaller id, and
    a query with fewer than ``k`` candidates returns them all. Rows with a null id, vector or component are dropped, and
    short vectors are zero-padded. Duplicate data rows are separate candidates, while queries are deduplicated by id,
    keeping the smallest vector. Scores are exact, but are clamped to the bigint range.
    """
    spark, data, queries = (
        data.sparkSession,
        _prepare_vectors(data),
        first_rows(_prepare_vectors(queries), ["id"], ["vector"]),
    )
    widths = [df.agg(F.max(size("vector"))).first()[0] for df in (data, queries)]
    if None in widths:
        return local_table(
            spark, [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    ship_package(spark)
    width = max(*widths, 1)
    sample = sample_by_hash(data, tiling.pivots * _SAMPLE_PER_PIVOT).toArrow()
    pivots = choose_pivots(to_padded_matrix(sample["vector"], width), tiling.pivots)

    assigned_data = materialize(
        _map_vectors(data, width, partial(_locate_data, pivots), _LOCATED_SCHEMA)
    )
    top_per_cell = top_n_per_group(
        assigned_data,
        ["cell"],
        ["norm * cos(angle) DESC", "id"],
        min(k + 1, 64),
        "place",
    ).toArrow()
    representatives = CellRepresentatives(
        top_per_cell["id"].to_numpy(), to_padded_matrix(top_per_cell["vector"], width)
    )
    locate_queries = partial(_locate_queries, pivots, representatives, k)
    queries = materialize(
        _map_vectors(queries, width, locate_queries, f"{_LOCATED_SCHEMA}, floor double")
    )
    summaries = _summarize_cells(assigned_data, pivots, "max(norm)"), _summarize_cells(
        queries, pivots, "min(floor)"
    )
    routing = Routing.plan(*summaries, tiling.group_rows, tiling.slice_rows)

    grouped_queries = _map_vectors(
        queries, width, partial(_route_queries, routing), _ROUTED_SCHEMA
    ).groupBy("group_no", "slice_no")
    grouped_data = _map_vectors(
        assigned_data, width, partial(_route_data, routing), _ROUTED_SCHEMA
    ).groupBy("group_no", "slice_no")
    local_top_k = grouped_queries.cogroup(grouped_data).applyInArrow(
        partial(_compute_local_top_k, k, width), _RESULT_SCHEMA
    )
    ranked = top_n_per_group(
        local_top_k, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
