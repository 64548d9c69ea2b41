"""Distributed suffix array construction and repeated-run detection over integer sequences.

Each sequence is a row with non-empty ``symbols`` and a ``start``. Its suffixes occupy positions ``start``,
``start + 1`` and so on, which must not overlap those of another sequence. "Earlier" means at a smaller position.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.frames import apply_to_groups, add_row_numbers, union_all
from staycast.operators.frames import aggregate, derive, over, project
from staycast.runtime import materialize

# Initial prefix length for prefix doubling. These symbols are compared directly rather than by rank.
SEED_SYMBOLS = 16
BLOCK_SUFFIXES = 8192

_MERGE_FAN_IN = 64
_SUFFIX_COLUMNS = ["start", "position", "remaining", "key"]
_SCAN_RESULT_SCHEMA = "slot bigint, start bigint, position bigint, lcp bigint, repeat bigint, settled boolean"


def build_suffix_keys(sequences: DataFrame, seed: int = SEED_SYMBOLS) -> DataFrame:
    """Build a compact, order-preserving sort ``key`` for every suffix by prefix doubling (Manber and Myers, 1993).

    A key is the first ``seed`` symbols, followed by the ranks of the prefixes of length ``2 * seed``, ``4 * seed`` and
    so on. Only distinct prefixes are ranked, using a range-partitioned sort, so frequent prefixes do not become hot
    keys. A suffix is resolved once its prefix is unique or covers the whole suffix, and a sequence leaves the loop once
    all of its suffixes are resolved.
    """
    exploded = sequences.selectExpr(
        "start", "symbols", "posexplode(symbols) AS (offset, symbol)"
    )
    columns = {"position": "start + offset", "remaining": "size(symbols) - offset"}
    active = project(
        exploded,
        "start",
        **columns,
        key=f"slice(symbols, offset + 1, {seed})",
        shared="true",
    )
    finished, prefix_length = [], seed
    while True:
        active = derive(active, tied=f"shared AND remaining > {prefix_length}")
        second_half = f"if(tied, lead(key, {prefix_length}) {over(['start'], ['position'])}, NULL)"
        active = materialize(
            derive(active, second_half=second_half, busy=f"max(tied) {over(['start'])}")
        )
        finished.append(active.filter("NOT busy").select(_SUFFIX_COLUMNS))
        tied = active.filter("tied")
        if tied.isEmpty():
            return union_all(finished)
        prefixes = aggregate(
            tied, ["key", "second_half"], shared="count(*) > 1"
        ).orderBy("key", "second_half")
        prefixes = derive(prefixes, rank="monotonically_increasing_id()")
        ranked = tied.drop("shared").join(prefixes, ["key", "second_half"])
        resolved = project(
            active.filter("busy AND NOT tied"), *_SUFFIX_COLUMNS, shared="false"
        )
        active = (
            derive(ranked, key="array_append(key, rank)")
            .select(resolved.columns)
            .union(resolved)
        )
        prefix_length *= 2


def build_suffix_array(
    sequences: DataFrame, seed: int = SEED_SYMBOLS
) -> tuple[DataFrame, int]:
    """Return the suffix array (``slot``, ``start``, ``position``, ``lcp``) and the number of suffixes.

    ``lcp`` is the length of the longest common prefix (LCP) with the previous slot. Equal suffixes are ordered by
    position. Comparing two keys gives a lower bound on the LCP; the comparison then continues with the keys after the
    matched prefix, at least halving the remainder on each iteration.
    """
    ordered, n_suffixes = add_row_numbers(
        build_suffix_keys(sequences, seed), ["key", "position"], "slot"
    )
    previous = project(
        ordered,
        slot="slot + 1",
        other="position",
        other_key="key",
        other_remaining="remaining",
    )
    pairs = derive(
        ordered.join(previous, "slot", "left"),
        lcp="0L",
        most="least(remaining, nvl(other_remaining, 0))",
    )
    matched_entries = "array_position(array_append(zip_with(key, other_key, (a, b) -> a <=> b), false), false) - 1"
    matched_symbols = (
        f"if(equal < {seed}, equal, shiftleft({seed}L, int(equal) - {seed}))"
    )
    columns = ["slot", "start", "position", "other", "lcp", "most"]
    resolved = []
    while True:
        pairs = derive(
            derive(pairs, equal=f"nvl({matched_entries}, 0)"),
            lcp=f"least(most, lcp + {matched_symbols})",
        )
        pairs = materialize(
            project(pairs, *columns, known=f"equal < {seed} OR lcp = most")
        )
        resolved.append(
            pairs.filter("known").select("slot", "start", "position", "lcp")
        )
        pairs = project(
            pairs.filter("NOT known"),
            *columns,
            here="position + lcp",
            there="other + lcp",
        )
        if pairs.isEmpty():
            return union_all(resolved), n_suffixes
        pairs = pairs.join(project(ordered, "key", here="position"), "here")
        pairs = pairs.join(project(ordered, other_key="key", there="position"), "there")


def _deepest_intervals(positions: list[int], lcps: list[int]) -> list[int]:
    """For each suffix in a contiguous range, return the depth of its deepest LCP interval containing an earlier suffix.

    Intervals are traversed bottom-up with a stack, each propagating its earliest suffix to its parent. When two
    suffixes are compared in an interval, the later one is assigned that interval's depth.
    """
    depths, stack = [0] * len(positions), []
    for earliest, lcp_with_next in enumerate([*lcps[1:], 0]):
        while stack and stack[-1][0] >= lcp_with_next:
            depth, later = stack.pop()
            if positions[later] < positions[earliest]:
                earliest, later = later, earliest
            depths[later] = depth
        stack.append((lcp_with_next, earliest))
    return depths


def _scan_block(is_whole: bool, block: pa.Table) -> pa.Table:
    """Compute a block's repeat lengths. The earliest suffix of any interval that may extend past it stays unresolved."""
    block = block.sort_by("slot")
    lcp = block["lcp"].to_numpy().copy()
    repeat_length = np.maximum(
        block["repeat"].to_numpy(),
        _deepest_intervals(block["position"].to_pylist(), lcp.tolist()),
    )
    min_lcp_left = np.minimum.accumulate(lcp)
    min_lcp_right = np.minimum.accumulate(
        np.append(np.iinfo(np.int64).max, lcp[:0:-1])
    )[::-1]
    is_resolved = (repeat_length >= np.maximum(min_lcp_left, min_lcp_right)) | is_whole
    if len(unresolved_idx := np.flatnonzero(~is_resolved)):
        lcp[unresolved_idx] = np.minimum.reduceat(
            lcp, np.append(0, unresolved_idx[:-1] + 1)
        )
    columns = {name: block[name] for name in ("slot", "start", "position")}
    return pa.table(
        columns | {"lcp": lcp, "repeat": repeat_length, "settled": is_resolved}
    ).filter((repeat_length > 0) | ~is_resolved)


def find_repeated_runs(
    sequences: DataFrame, seed: int = SEED_SYMBOLS, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Find maximal runs that also start at an earlier position.

    Returns the sequence's ``start`` and the run's ``offset`` and ``length``. A run may overlap its earlier occurrence
    and other runs. Sequences are deduplicated before building the suffix array, and each later duplicate is reported as
    one run. The array is scanned in blocks, and unresolved suffixes are rescanned in progressively larger blocks.
    """
    originals = materialize(aggregate(sequences, ["symbols"], start="min(start)"))
    duplicates = project(
        sequences.join(originals, "start", "anti"),
        "start",
        offset="0",
        length="size(symbols)",
    )
    suffixes, n_suffixes = build_suffix_array(originals, seed)
    suffixes = derive(suffixes, repeat="0L")
    scans = []
    block_size = block_suffixes
    while True:
        blocks = derive(suffixes, block=f"slot DIV {block_size}").groupBy("block")
        scans.append(
            materialize(
                apply_to_groups(
                    blocks,
                    partial(_scan_block, block_size >= n_suffixes),
                    _SCAN_RESULT_SCHEMA,
                )
            )
        )
        if block_size >= n_suffixes:
            break
        suffixes = scans[-1].filter("NOT settled")
        block_size = block_size * _MERGE_FAN_IN
    repeats = derive(union_all(scans).filter("settled"), stop="position + repeat")
    runs = aggregate(
        repeats,
        ["start", "stop"],
        offset="int(min(position) - start)",
        length="int(max(repeat))",
    )
    return runs.drop("stop").unionByName(duplicates)
