"""Hamming distance self-join on 64-bit fingerprints, using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share many bits. Each index node stores the bits common to a range of
sorted fingerprints, so a search accumulates distance from the root down and prunes a whole range once it exceeds the
threshold (Tang et al., 2015).

To distribute the work, the bits are split into blocks; two matching fingerprints differ in at most ``distance`` of
them. One index is built per combination of matching blocks, with those bits as the leading sort key. Spark sorts the
indexes and splits them into pages of bounded size. Each page is compared with itself and with later pages that share
one of its keys, so even a hot key holding a third of all fingerprints is spread over many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staycast.llm.components import union_sets
from staycast.operators.frames import derive, project, stack
from staycast.operators.vectors import split_batches_by_key, to_arrays
from staycast.runtime import materialize, ship_package, shuffle_partitions

ROWS_PER_PAGE = 4096

_ROWS_PER_KEY = 256
_MAX_INDEXES = 128
_PROBE_BATCH_SIZE = 512
_ALL_BITS = ~np.uint64(0)
_PAGE_SCHEMA = "key_bits bigint, first bigint, last bigint, shared_bits bigint, members array<bigint>"

Block = tuple[int, int]


def key_choices(distance: int, rows: int) -> list[tuple[list[Block], list[Block]]]:
    """Return each index's key and non-key blocks as (lowest bit, width). More rows mean longer keys and more indexes."""
    n = distance + 1
    while (
        rows >> 64 * (n - distance) // n > _ROWS_PER_KEY
        and comb(n + 1, distance) <= _MAX_INDEXES
    ):
        n += 1
    blocks = [
        (low, high - low) for low, high in pairwise(64 * i // n for i in range(n + 1))
    ]
    keys = combinations(blocks, n - distance)
    return [
        (list(key), [block for block in blocks if block not in key]) for key in keys
    ]


def _block_mask_expr(blocks: list[Block]) -> str:
    """Return the bitmask of the given blocks as a SQL bigint literal."""
    return f"({np.uint64(sum((1 << width) - 1 << low for low, width in blocks)).astype(np.int64)}L)"


def _permute_blocks_expr(blocks: list[Block]) -> str:
    """Return SQL that permutes the fingerprint's blocks into the given order, most significant first."""
    terms, shift = [], 64
    for low, width in blocks:
        shift -= width
        terms.append(
            f"shiftleft(shiftrightunsigned(fingerprint & {_block_mask_expr([(low, width)])}, {low}), {shift})"
        )
    return " | ".join(terms)


def _sort_by_gray_rank(fingerprints: DataFrame, distance: int) -> DataFrame:
    layouts = key_choices(distance, fingerprints.count())
    indexes = [
        {
            "key_bits": _block_mask_expr(key),
            "gray_rank": _permute_blocks_expr(key + rest),
        }
        for key, rest in layouts
    ]
    entries = stack(fingerprints, ["fingerprint"], indexes)
    for shift in (1, 2, 4, 8, 16, 32):
        entries = derive(
            entries, gray_rank=f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})"
        )
    return entries.repartitionByRange("key_bits", "gray_rank").sortWithinPartitions(
        "key_bits", "gray_rank"
    )


def _paginate(
    page_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in split_batches_by_key(batches, "key_bits"):
        for members in np.array_split(
            group["fingerprint"].to_numpy(), -(-len(group) // page_rows)
        ):
            shared_bits = ~np.bitwise_or.reduce(members ^ members[0], keepdims=True)
            columns = [
                group["key_bits"][:1],
                members[:1],
                members[-1:],
                shared_bits,
                to_arrays(members[None]),
            ]
            yield pa.record_batch(
                columns, ["key_bits", "first", "last", "shared_bits", "members"]
            )


@dataclass(frozen=True)
class GrayIndex:
    """Binary tree index over one page, stored level by level from the root.

    Each node holds the bits common to all fingerprints below it, excluding those already covered by its ancestors.
    """

    size: int
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, members: np.ndarray) -> "GrayIndex":
        patterns = np.pad(
            members,
            (0, (1 << (len(members) - 1).bit_length()) - len(members)),
            mode="edge",
        )
        masks = np.full(len(patterns), _ALL_BITS)
        levels = []
        while len(patterns) > 1:
            parent_masks = masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2])
            levels.append((masks & ~parent_masks.repeat(2), patterns))
            masks = parent_masks
            patterns = patterns[::2].copy()
        return cls(len(members), [(masks, patterns), *reversed(levels)])

    def search(
        self, probes: np.ndarray, key_bits: np.uint64, distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probe and member indices of pairs that match on ``key_bits`` and are within ``distance`` bits."""
        probe = np.arange(len(probes))
        node = np.zeros(len(probes), np.int64)
        dist = np.zeros(len(probes), np.uint8)
        for depth, (masks, patterns) in enumerate(self.levels):
            if depth:
                probe = np.tile(probe, 2)
                node = np.append(2 * node, 2 * node + 1)
                dist = np.tile(dist, 2)
            diff_bits = (probes[probe] ^ patterns[node]) & masks[node]
            dist += np.bitwise_count(diff_bits)
            active = np.flatnonzero((dist <= distance) & (diff_bits & key_bits == 0))
            probe = probe[active]
            node = node[active]
            dist = dist[active]
        return probe[node < self.size], node[node < self.size]


def _search_pages(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matches for each page pair, so there are fewer edges than fingerprints."""
    for batch in batches:
        for key_bits, *pages in zip(
            batch["key_bits"].to_numpy().view(np.uint64),
            batch["members"],
            batch["probes"],
        ):
            members, probes = (page.values.to_numpy().view(np.uint64) for page in pages)
            nodes, node_idx = np.unique(
                np.append(members, probes).view(np.int64), return_inverse=True
            )
            index = GrayIndex.of(members)
            roots = np.arange(len(nodes))
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                probe_idx, member_idx = index.search(
                    probes[start : start + _PROBE_BATCH_SIZE], key_bits, distance
                )
                union_sets(
                    roots,
                    node_idx[len(members) + start + probe_idx],
                    node_idx[member_idx],
                )
            has_parent = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[has_parent], "other": nodes[roots][has_parent]}
            )


def _find_candidate_page_pairs(pages: DataFrame, distance: int) -> DataFrame:
    """Pair distinct pages that share a key, pruning pairs whose root patterns differ by more than ``distance``."""
    bounds = derive(
        pages.drop("members"),
        key="explode(array_distinct(array(first & key_bits, last & key_bits)))",
    )
    other_bounds = project(
        bounds, "key_bits", "key", other_first="first", other_bits="shared_bits"
    )
    condition = f"first < other_first AND bit_count((first ^ other_first) & shared_bits & other_bits) <= {distance}"
    pairs = (
        bounds.join(other_bounds, ["key_bits", "key"])
        .filter(condition)
        .select("key_bits", "key", "first", "other_first")
    )
    pairs = pairs.join(pages, ["key_bits", "first"])
    pairs = pairs.join(
        project(pages, "key_bits", other_first="first", probes="members"),
        ["key_bits", "other_first"],
    )
    key_filters = {
        name: f"filter({name}, member -> member & key_bits = key)"
        for name in ("members", "probes")
    }
    return project(pairs, "key_bits", **key_filters)


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, page_rows: int = ROWS_PER_PAGE
) -> DataFrame:
    """Return edges (``node``, ``other``) between the distinct, non-null bigints in the ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``distance`` bits, but dense clusters produce
    far fewer edges.
    """
    if not 0 <= distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    spark = fingerprints.sparkSession
    ship_package(spark)
    entries = _sort_by_gray_rank(fingerprints, distance).select(
        "key_bits", "fingerprint"
    )
    pages = materialize(entries.mapInArrow(partial(_paginate, page_rows), _PAGE_SCHEMA))
    self_pairs = pages.select("key_bits", "members", col("members").alias("probes"))
    pairs = self_pairs.unionByName(
        _find_candidate_page_pairs(pages, distance)
    ).repartition(shuffle_partitions(spark))
    return pairs.mapInArrow(
        partial(_search_pages, distance), "node bigint, other bigint"
    )
