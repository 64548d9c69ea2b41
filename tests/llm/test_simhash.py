import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from staycast.llm import hamming, jobs
from staycast.llm.components import connected_components
from staycast.llm.hamming import GrayIndex, find_hamming_edges, key_choices
from staycast.llm.simhash import drop_near_duplicates, find_simhash_groups
from staycast.sources.tables import local_table, read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = frozenset({a, b, *components.get(a, ()), *components.get(b, ())})
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def brute_force_edges(fingerprints, max_distance: int = 4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    group_by_fp = {
        fp: group
        for group in reference_components(
            brute_force_edges({value for _, value in fingerprints})
        )
        for fp in group
    }
    fingerprints_with_id = [
        (doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None
    ]
    return sort_rows(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints_with_id
                    if other_fp in group_by_fp.get(fp, {fp})
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    )


def make_clustered_fingerprints() -> list[int]:
    """Generate fingerprints clustered around a few centres, with about a third in the first cluster."""
    rng = random.Random(4)
    centres = [0, 0, 0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(5))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(700)
    ]
    return sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})


def test_gray_index_search_matches_brute_force():
    fingerprints = np.array(make_clustered_fingerprints()).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
    assert sorted(
        zip(*GrayIndex.of(fingerprints).search(fingerprints, np.uint64(0), 4))
    ) == list(zip(*expected))


@pytest.mark.parametrize(
    ("distance", "assumed_rows"), [(4, 10**3), (4, 10**10), (2, 10**3), (0, 10**3)]
)
def test_hamming_edges_across_pages_match_brute_force_components(
    spark, monkeypatch, distance, assumed_rows
):
    monkeypatch.setattr(
        hamming, "key_choices", lambda distance, _: key_choices(distance, assumed_rows)
    )
    df = local_table(
        spark, [(fp,) for fp in make_clustered_fingerprints()], "fingerprint bigint"
    )
    assert reference_components(
        find_hamming_edges(df, distance, page_rows=25).collect()
    ) == reference_components(
        brute_force_edges(make_clustered_fingerprints(), distance)
    )


def test_key_length_grows_with_fingerprint_count():
    assert [
        len(key_choices(4, num_rows)) for num_rows in (10**5, 10**8, 10**10, 10**12)
    ] == [5, 15, 35, 70]


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(
    spark, as_if_large
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1000 + n) for n in range(150)]
        + [(-1, -2), (-2, -1), (-5, -5)]
    )
    actual = connected_components(
        local_table(spark, edges, "node bigint, other bigint"), links_per_task=20
    ).collect()
    assert reference_components(actual) == reference_components(edges)
    assert len({root for _, root in actual}) == 4 and len(actual) == len(
        {node for edge in edges for node in edge}
    )


def test_groups_match_reference_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (12, EDGE_CASE_ROWS[-1][1].upper() + " and a new ending"),
        (13, "a b c d e"),
        (14, "É é"),
    ]
    actual = find_simhash_groups(documents(spark, rows, clashing=True)).collect()
    assert sort_rows(
        (doc_id, fp & UINT64_MASK, group) for doc_id, fp, group in actual
    ) == reference_groups(rows)
    assert [row.component_id for row in actual if row.doc_id == 12] == [11]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    original = generate_text(1, 2000)
    other = generate_text(2, 50)
    rows = [
        (3, original),
        (3, original),
        (4, original + " more"),
        (None, original),
        (4, other),
        (6, ""),
        (7, None),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, (None, "alone")], clashing=True)
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, original),
        (4, other),
        (6, ""),
        (None, "alone"),
    ]
    assert_columns_untouched(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_groups(documents(spark, [])).isEmpty()


def test_job_matches_reference_on_sample_data(spark, tiny_dir):
    rows = collect_sorted_rows(
        read_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fp:016x}", group) for doc_id, fp, group in reference_groups(rows)
    ]
    assert (
        collect_sorted_rows(
            jobs.near_duplicate_groups(spark, tiny_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
