"""Near-duplicate detection with SimHash (Charikar, 2002): cluster document fingerprints by Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from staycast.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from staycast.llm.components import connected_components
from staycast.llm.frames import (
    digest,
    join_document_results,
    make_text_udf,
    with_group_aggregates,
)
from staycast.llm.hamming import find_hamming_edges
from staycast.llm.text import Words, build_byte_table
from staycast.operators.frames import aggregate, derive
from staycast.operators.joins import salted_left_join
from staycast.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_LOWERCASE_WORD_TABLE = build_byte_table(" \t\n\v\f\r", lower=True)
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_LANE_LOW_BIT_MASK = 0x0001_0001_0001_0001


def _count_set_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count the set bits at each bit position per segment of hashes. Each addition updates four 16-bit counters."""
    sums = [
        np.add.reduceat(hashes >> shift & _LANE_LOW_BIT_MASK, starts)
        for shift in range(16)
    ]
    return (
        np.column_stack(sums)
        .astype("<u8")
        .view("<u2")
        .reshape(-1, 16, 4)
        .transpose(0, 2, 1)
        .reshape(-1, 64)
    )


def fingerprints_of(shingle_words: int, texts: pa.Array) -> np.ndarray:
    """Compute each text's SimHash fingerprint as the bitwise majority of its shingle hashes."""
    words = Words.split(texts, _LOWERCASE_WORD_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = segment_ids(shingle_counts)
    shingle_starts = concat_ranges(words.first[:-1], shingle_counts)
    word_bytes = words.data.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, lengths_to_offsets(shingle_counts)[-1], _SHINGLE_BATCH_SIZE):
        batch_text_idx = text_idx[start : start + _SHINGLE_BATCH_SIZE]
        first_word = shingle_starts[start : start + _SHINGLE_BATCH_SIZE]
        spans = zip(
            words.bounds[first_word].tolist(),
            (words.bounds[first_word + widths[batch_text_idx]] - 1).tolist(),
        )
        hashes = map(
            xxh64_intdigest,
            [word_bytes[begin:end] for begin, end in spans],
            repeat(HASH_SEED),
        )
        segment_starts = np.flatnonzero(np.diff(batch_text_idx, prepend=-1))
        bit_counts[batch_text_idx[segment_starts]] += _count_set_bits(
            np.fromiter(hashes, np.uint64, len(batch_text_idx)), segment_starts
        )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, *extra_exprs: str
) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``fingerprint`` and ``extra_exprs``."""
    fingerprint_udf = make_text_udf(
        documents.sparkSession, partial(fingerprints_of, shingle_words), "bigint"
    )
    return materialize(
        documents.select(
            "doc_id",
            fingerprint_udf("text").alias("fingerprint"),
            *map(expr, extra_exprs),
        )
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, **agg_exprs: str
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its aggregates and ``root``, its cluster's representative fingerprint.

    Fingerprints are deduplicated first, so each contributes one index entry and one join row regardless of frequency.
    """
    nodes = materialize(aggregate(fingerprints, ["fingerprint"], **agg_exprs))
    edges = find_hamming_edges(nodes.select("fingerprint"), max_distance)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return derive(
        nodes.join(roots, "fingerprint", "left"), root="coalesce(root, fingerprint)"
    )


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` per input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Every shingle in the text contributes its XXH64 hash,
    including repeats, and tied bits are 0. A text with fewer than ``shingle_words`` words forms one shingle. A null or
    blank text has fingerprint 0 and is clustered normally. Fingerprints within Hamming distance ``max_distance`` are
    connected, and the component id is the smallest ``doc_id`` in the connected component. Rows with null ids are
    included, but the component id is null only if all of its ids are null.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clustered = _cluster_fingerprints(
        fingerprints, max_distance, first_id="min(doc_id)"
    )
    components = with_group_aggregates(
        clustered, "root", "fingerprint", component_id="min(first_id)"
    )
    return salted_left_join(fingerprints, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_simhash_groups`` cluster, preserving all columns.

    Null ids sort last. Ties on id are broken by text digest; among rows equal in both, an arbitrary one is kept.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, f"{digest('text')} AS text_digest"
    )
    distinct_docs = aggregate(
        fingerprints, ["fingerprint", "doc_id", "text_digest"], repeated="count(*) > 1"
    )
    canonical_expr = (
        "min(struct(doc_id IS NULL AS nameless, doc_id, text_digest, repeated))"
    )
    clustered = _cluster_fingerprints(distinct_docs, max_distance, kept=canonical_expr)
    canonical_keys = materialize(
        aggregate(clustered, ["root"], kept="min(kept)").select("kept.*")
    )
    unique_rows = join_document_results(
        documents, canonical_keys.filter("NOT repeated"), "semi"
    )
    duplicate_keys = canonical_keys.filter("repeated")
    if duplicate_keys.isEmpty():
        return unique_rows
    return unique_rows.union(
        join_document_results(documents, duplicate_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
