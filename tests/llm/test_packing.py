import zlib

import numpy as np
import pytest

from staycast.llm import jobs
from staycast.llm.encoder import Encoder
from staycast.llm.genetic import Island
from staycast.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from staycast.sources.tables import local_table, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, collect_sorted_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Return lengths that exactly fill `num_bins` bins of 1000, three per bin: a hard case for best-fit decreasing."""
    rng = np.random.default_rng(3)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def assert_gapless(packed_df, capacity: int) -> int:
    end_offsets = {}
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Encoder.load(jobs.PACKING_VOCABULARY).tokenizer
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return sort_rows(pieces)


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([6, 6, 6], 3), ([5, 5, 5, 5], 2), ([7, 7, 4, 4, 4], 4), ([1], 1)],
)
def test_bin_count_lower_bound(lengths, bins):
    assert Island(np.array(lengths), 10, np.random.default_rng(0)).fewest_bins == bins


def test_crossover_assigns_every_item_once_within_capacity():
    island = Island(make_triplet_lengths(30), 1000, np.random.default_rng(0))
    child, *donors = island.founders(4)
    for generation in range(100):
        child = island.crossover(child, donors[generation % 3])
        loads = island.loads(child)
        assert loads.sum() == 30_000 and 0 < loads.min() and loads.max() <= 1000


def test_evolution_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    pieces_df = local_table(
        spark,
        [(n, 0, length) for n, length in enumerate(make_triplet_lengths(80).tolist())],
        PIECES_SCHEMA,
    )
    pieces_df = pieces_df.selectExpr("*", "'own' AS place", "'replaced' AS offset")
    baseline_df = pack_pieces(
        pieces_df,
        1000,
        EvolutionConfig(120, islands=1, epochs=1, population=1, children_per_epoch=0),
    )
    config = EvolutionConfig(120, population=1, children_per_epoch=100)
    evolved_df, repartitioned_df = (
        pack_pieces(df, 1000, config) for df in (pieces_df, pieces_df.repartition(5))
    )
    assert assert_gapless(evolved_df, 1000) <= assert_gapless(baseline_df, 1000) - 4
    assert sorted(evolved_df.collect()) == sorted(repartitioned_df.collect()) and set(
        collect_sorted_rows(evolved_df, "place")
    ) == {("own",)}


def test_edge_case_rows_round_trip_through_packing(spark):
    pieces_df = split_documents(
        documents(spark, EDGE_CASE_ROWS, clashing=True),
        Encoder.load(jobs.PACKING_VOCABULARY),
        128,
        2,
    )
    packed_df = pack_pieces(pieces_df, 128)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == expected_pieces(EDGE_CASE_ROWS, 128)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == assert_gapless(packed_df, 128)
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_plan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            local_table(
                spark, [(1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 10)], PIECES_SCHEMA
            ),
            10,
        )


def test_job_matches_reference_checksums_and_packs_near_optimally(spark, tiny_dir):
    pieces = expected_pieces(
        collect_sorted_rows(read_table(spark, tiny_dir, "documents"), "doc_id", "text"),
        1024,
    )
    packed_df = jobs.packed_sequences(spark, tiny_dir)
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    lower_bound = Island(
        np.array([piece[3] for piece in pieces]), 1024, np.random.default_rng(0)
    ).fewest_bins
    assert assert_gapless(packed_df, 1024) <= lower_bound + 1
