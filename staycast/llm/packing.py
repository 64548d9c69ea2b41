"""Pack tokenised documents into training sequences with a grouping genetic algorithm.

Pieces shorter than a full sequence are sorted by length and assigned round-robin to pools of bounded size, so every
pool has the same length distribution. Each pool is optimised by several islands in separate tasks. Between epochs, a
shuffle migrates each island's best packing to the next island in a ring topology.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, posexplode, struct

from staycast.llm.arrays import lengths_to_offsets, segment_ids
from staycast.llm.encoder import Encoder
from staycast.llm.frames import apply_to_groups, add_row_numbers, make_text_udf
from staycast.llm.genetic import Island
from staycast.llm.text import binary_array
from staycast.operators.frames import aggregate, derive, project
from staycast.runtime import SEED, materialize, shuffle_partitions

_ISLAND_SCHEMA = "pool bigint, island bigint, lengths array<bigint>, population array<binary>, n_bins bigint"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings, applied to each pool of at most ``pool_pieces`` pieces."""

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children_per_epoch: int = 30


def _encode_and_split(
    encoder: Encoder, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    text_idx = segment_ids(piece_counts)
    lengths = np.full(piece_offsets[-1], capacity)
    lengths[piece_offsets[:-1]] = (token_counts - 1) % capacity + 1
    token_offsets = lengths_to_offsets(lengths)
    fields = [
        token_offsets[:-1] - token_offsets[piece_offsets[text_idx]],
        lengths,
        binary_array(ids, token_offsets),
    ]
    return pa.ListArray.from_arrays(
        piece_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "ids"])
    )


def split_documents(
    documents: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit integers in one
    binary value). Only a document's first piece may be shorter than ``capacity``. A null or empty text yields one piece
    containing only the end id, and duplicate rows yield duplicate pieces.
    """
    return_type = "array<struct<start: bigint, length: bigint, ids: binary>>"
    split_udf = make_text_udf(
        documents.sparkSession,
        partial(_encode_and_split, encoder, capacity, end_id),
        return_type,
    )
    pieces = documents.select("doc_id", split_udf("text").alias("pieces"))
    return pieces.select("doc_id", posexplode("pieces").alias("piece", "cut")).select(
        "doc_id", "piece", "cut.*"
    )


def _evolve_island(
    capacity: int, effort: EvolutionConfig, epoch: int, arrivals: pa.Table
) -> pa.Table:
    """Evolve an island for one epoch. Emit its new state and a row migrating its best packing to the next island."""
    state, *migrants = sorted(
        arrivals.to_pylist(), key=lambda row: row["lengths"] is None
    )
    rng = np.random.default_rng([SEED, state["pool"], state["island"], epoch])
    island = Island(np.array(state["lengths"]), capacity, rng)
    population = [
        np.frombuffer(packing, np.int32)
        for row in (state, *migrants)
        for packing in row["population"]
    ]
    population = island.evolve(
        population or island.founders(effort.population),
        effort.population,
        effort.children_per_epoch,
    )
    state |= {
        "population": [packing.tobytes() for packing in population],
        "n_bins": int(population[0].max()) + 1,
    }
    elite = {
        "island": (state["island"] + 1) % effort.islands,
        "lengths": None,
        "population": state["population"][:1],
    }
    return pa.Table.from_pylist([state, state | elite], arrivals.schema)


def _assign_pieces_to_bins(survivors: pa.Table) -> pa.Table:
    """Map each piece to its bin's first piece and its token offset in that bin, using the pool's best packing."""
    best = (
        survivors.sort_by([("n_bins", "ascending"), ("island", "ascending")])
        .slice(0, 1)
        .to_pylist()[0]
    )
    packing = np.frombuffer(best["population"][0], np.int32)
    lengths = np.array(best["lengths"])
    order = np.argsort(packing, kind="stable")
    offsets = lengths_to_offsets(lengths[order])[:-1]
    bin_starts = np.searchsorted(packing[order], packing[order])
    pool = np.full(len(order), best["pool"])
    return pa.table(
        {
            "pool": pool,
            "seat": order,
            "leader": order[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )


def _run_genetic_search(
    pools: DataFrame, capacity: int, effort: EvolutionConfig
) -> DataFrame:
    islands = pools.selectExpr(
        "*", f"explode(sequence(0L, {effort.islands - 1})) AS island"
    )
    islands = project(
        islands,
        "pool",
        "island",
        "lengths",
        population="CAST(array() AS array<binary>)",
        n_bins="0L",
    )
    for epoch in range(effort.epochs):
        # The rows are few but CPU-heavy, so set the partition count explicitly instead of letting data size decide.
        partitioned = islands.repartition(
            shuffle_partitions(pools.sparkSession), "pool", "island"
        )
        evolve_fn = partial(_evolve_island, capacity, effort, epoch)
        islands = apply_to_groups(
            partitioned.groupBy("pool", "island"), evolve_fn, _ISLAND_SCHEMA
        )
    islands_by_pool = islands.filter("lengths IS NOT NULL").groupBy("pool")
    return apply_to_groups(
        islands_by_pool,
        _assign_pieces_to_bins,
        "pool bigint, seat bigint, leader bigint, offset bigint",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, effort: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign a ``sequence_id`` and token ``offset`` to each row of ``pieces`` (``doc_id``, ``piece``, ``length``).

    These two columns are overwritten if present; all others pass through. Sequences hold at most ``capacity`` tokens
    without gaps, and no pool uses more sequences than best-fit decreasing would. Length ties are broken by ``doc_id``
    and ``piece``, so the result is independent of partitioning. Null ids and duplicate rows are packed normally.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    items = materialize(pieces.select(struct("*").alias("item")))
    length = col("item.length").cast("bigint")
    n_valid, n_full = items.agg(
        count_if(length.between(1, capacity)), count_if(length == capacity)
    ).first()
    ranked, n_total = add_row_numbers(
        items, [length.desc(), "item.doc_id", "item.piece"], "place"
    )
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces do not have between 1 and {capacity} tokens."
        )
    n_pools = max(1, -(-(n_total - n_full) // effort.pool_pieces))
    pooled = project(
        ranked.filter(length < capacity),
        pool=f"(place - {n_full}) % {n_pools}",
        length="bigint(item.length)",
    )
    assignments = _run_genetic_search(
        aggregate(pooled, ["pool"], lengths="sort_array(collect_list(length), false)"),
        capacity,
        effort,
    )
    assignments = derive(
        assignments,
        place=f"{n_full} + pool + seat * {n_pools}",
        leader=f"{n_full} + pool + leader * {n_pools}",
    )
    packed_item = col("item").withField("sequence_id", coalesce("leader", "place"))
    packed_item = packed_item.withField("offset", coalesce("offset", lit(0)))
    return (
        ranked.join(assignments, "place", "left")
        .select(packed_item.alias("item"))
        .select("item.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into training rows: ``sequence_id``, ``ids``, ``doc_ids``, ``offsets``."""
    sequences = aggregate(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))"
    return project(
        sequences,
        "sequence_id",
        ids=ids_expr,
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )
