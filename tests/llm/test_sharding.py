from pathlib import Path

import pytest
from xxhash import xxh64_intdigest

from staycast.llm import jobs, sharding
from staycast.llm.sharding import build_shard_directory, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(100, 300)),
    *[(20, "é" * 900)] * 4,
]
LIMIT = 4000


def hash_bits(doc_id: int | None, text: str | None) -> str:
    if doc_id is None and text is None:
        return f"{42:064b}"
    key = text.encode() if doc_id is None else doc_id.to_bytes(8, "little", signed=True)
    return f"{xxh64_intdigest(key, 42):064b}"


def size(rows) -> int:
    return sum(len((text or "").encode()) for _, text in rows)


def split_recursively(rows, prefix: str = "") -> dict[str, list]:
    rows = [row for row in rows if hash_bits(*row).startswith(prefix)]
    if size(rows) <= LIMIT or len({hash_bits(*row) for row in rows}) == 1:
        return {f"b{prefix}": rows} if rows else {}
    return split_recursively(rows, prefix + "0") | split_recursively(rows, prefix + "1")


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_written_shards_match_recursive_split(
    spark, out_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SHARDS", broadcast_limit)
    written_df, directory_df = write_shards(
        documents(spark, ROWS, clashing=True), out_dir, LIMIT
    )
    buckets = split_recursively(ROWS)
    expected_directory = [
        (name, len(name) - 1, len(rows), size(rows), size(rows) > LIMIT)
        for name, rows in buckets.items()
    ]
    assert collect_sorted_rows(
        directory_df, "shard", "depth", "n_documents", "n_bytes", "oversized"
    ) == sorted(expected_directory)
    assert sum(oversized for *_, oversized in expected_directory) == 3
    expected_rows = sort_rows(
        (name, *row) for name, rows in buckets.items() for row in rows
    )
    assert collect_sorted_rows(written_df, "shard_", "doc_id", "text") == expected_rows
    assert len(list(Path(out_dir).glob("shards/*/*.parquet"))) == len(buckets)
    assert_columns_untouched(written_df)


def test_bucket_at_exact_size_limit_is_not_split(spark):
    directory_df = build_shard_directory(
        documents(spark, [(1, "ab"), (2, "cd")]), max_bytes=4
    )
    assert collect_sorted_rows(directory_df, "shard", "n_bytes") == [("b", 4)]


def test_empty_input_produces_no_shards(spark, out_dir):
    assert all(df.isEmpty() for df in write_shards(documents(spark, []), out_dir))


def test_job_lists_every_document_once_within_size_limit(spark, tiny_dir, out_dir):
    result_pdf = jobs.sharded_documents(
        spark, tiny_dir, out_dir, max_bytes=60_000
    ).toPandas()
    assert (
        sorted(result_pdf.doc_id) == list(range(200))
        and result_pdf.shard_bytes.max() <= 60_000
    )
    assert (
        result_pdf.groupby("shard")
        .n_bytes.transform("sum")
        .equals(result_pdf.shard_bytes)
    )
