"""Exact token counts for documents of any length, computed by aligning overlapping chunks.

A long text is split into overlapping chunks that any task can encode independently, with offsets. Tokens near a chunk
edge may be wrong, so adjacent chunks are spliced at a stable boundary inside their overlap. A boundary is stable if:

- Both encodings start a pre-token there. Merges never cross pre-tokens and the pre-tokenizer has no lookbehind, so
  the right chunk is correct from that boundary on if the left chunk is correct up to it.
- It is at least two whole pre-tokens plus the longest special token away from either chunk edge, so it is unaffected
  by lookahead, Unicode composition or a special token truncated by the split.
- Both encodings assign the same token ids to the pre-tokens on either side.

If an overlap has no stable boundary, the text is retried with a wider overlap, and ultimately as a single chunk.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycast.llm.encoder import Encoder
from staycast.llm.frames import digest, make_text_udf, union_all
from staycast.operators.frames import aggregate, derive, over, project
from staycast.operators.joins import salted_left_join
from staycast.runtime import materialize, ship_package

OVERLAP_GROWTH_FACTOR = 8

_CHUNKS_PER_BATCH = 64
_CHUNK_SCHEMA = "text_digest binary, chunk_no bigint, chunk string"
_CHUNK_TOKENS_SCHEMA = (
    "struct<n_tokens: bigint, head: map<bigint, int>, tail: map<bigint, int>>"
)


def _split_into_chunks(
    step: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield chunks starting ``step`` characters apart. Spark's ``substring`` would rescan the text for each chunk."""

    def iter_chunks() -> Iterator[dict]:
        for batch in batches:
            for text_digest, value in zip(
                batch["text_digest"].to_pylist(), batch["text"]
            ):
                text = value.as_py()
                for chunk_no, start in enumerate(
                    range(0, max(len(text) - overlap, 1), step)
                ):
                    yield {
                        "text_digest": text_digest,
                        "chunk_no": chunk_no,
                        "chunk": text[start : start + step + overlap],
                    }

    for rows in batched(iter_chunks(), _CHUNKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def _encode_chunk(encoder: Encoder, step: int, overlap: int, chunk: str) -> dict:
    """Return a chunk's token count and the token offset of each stable boundary in its head and tail overlaps.

    A boundary's key combines its position in the overlap with a checksum of the token ids on either side.
    """
    encoding = encoder.tokenizer.encode(chunk, add_special_tokens=False)
    ids = np.array(encoding.ids, np.uint32)
    offsets = encoding.offsets
    token_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
    char_starts = np.array(
        [offsets[token_idx][0] for token_idx in token_starts.tolist()], np.int64
    )
    max_special_len = max(map(len, encoder.special_strings), default=0)
    stable_start = np.searchsorted(char_starts, max_special_len) + 2
    stable_end = np.searchsorted(char_starts, len(chunk) - max_special_len) - 2

    def find_boundaries(start: int) -> list[tuple[int, int]]:
        low, high = np.searchsorted(char_starts, [start, start + overlap])
        return [
            (
                int(char_starts[i] - start) << 32
                | zlib.crc32(ids[token_starts[i - 1] : token_starts[i + 1]]),
                token_starts[i],
            )
            for i in range(max(low, stable_start), min(high, stable_end))
            if char_starts[i - 1] < char_starts[i] < char_starts[i + 1]
        ]

    return {
        "n_tokens": len(ids),
        "head": find_boundaries(0),
        "tail": find_boundaries(step),
    }


def _encode_chunks(
    encoder: Encoder, step: int, overlap: int, chunks: pa.Array
) -> list[dict]:
    return [
        _encode_chunk(encoder, step, overlap, chunk) for chunk in chunks.to_pylist()
    ]


def _count_chunked_tokens(
    texts: DataFrame, encoder: Encoder, step: int, overlap: int
) -> DataFrame:
    """Count tokens per distinct text at one overlap size, and flag whether all adjacent chunks share a boundary."""
    ship_package(texts.sparkSession)
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, step, overlap), _CHUNK_SCHEMA
    ).distinct()
    encode_udf = make_text_udf(
        texts.sparkSession,
        partial(_encode_chunks, encoder, step, overlap),
        _CHUNK_TOKENS_SCHEMA,
    )
    encoded = chunks.withColumn("tokens", encode_udf("chunk")).select(
        "text_digest", "chunk_no", "tokens.*"
    )
    chunk_pairs = derive(
        encoded, next_head=f"lead(head) {over(['text_digest'], ['chunk_no'])}"
    )
    chunk_pairs = derive(
        chunk_pairs,
        joint="array_min(array_intersect(map_keys(tail), map_keys(next_head)))",
    )
    return aggregate(
        chunk_pairs,
        ["text_digest"],
        n_tokens="sum(if(next_head IS NULL, n_tokens, tail[joint] - next_head[joint]))",
        aligned="every(next_head IS NULL OR joint IS NOT NULL)",
        n_chunks="count(*)",
        overlap_chars=f"if(count(*) > 1, {overlap}L, 0)",
    )


def _count_tokens_until_aligned(
    texts: DataFrame, encoder: Encoder, chunk_chars: int, overlap: int
) -> DataFrame:
    """Count tokens per distinct text, retrying with wider overlaps until all of its chunks align."""
    pending, attempts = texts, []
    while True:
        attempts.append(
            materialize(
                _count_chunked_tokens(
                    pending, encoder, max(chunk_chars, 2 * overlap), overlap
                )
            )
        )
        failed = attempts[-1].filter("NOT aligned")
        if failed.isEmpty():
            return union_all(attempts).filter("aligned")
        pending = texts.join(failed, "text_digest", "semi")
        overlap = overlap * OVERLAP_GROWTH_FACTOR


def count_tokens(
    documents: DataFrame,
    encoder: Encoder,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``n_chunks`` and ``overlap_chars`` for each input row.

    The count matches tokenizing the whole text at once, with each special token string counted as one token.
    Texts of up to ``chunk_chars`` are a single chunk with overlap 0 and are not shuffled. Longer texts are deduplicated
    before encoding and report the overlap at which they aligned. Null text is treated as empty. Null and duplicate ids
    are passed through unchanged. Other columns are ignored, and an empty input returns no rows.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    is_long = f"octet_length(text) > {chunk_chars} AND length(text) > {chunk_chars}"
    digest_expr = f"if({is_long}, {digest('text')}, NULL)"
    texts = project(
        documents, "doc_id", text="coalesce(text, '')", text_digest=digest_expr
    )
    long_texts = project(
        texts.filter(is_long), "text_digest", text="make_valid_utf8(text)"
    )
    counts_by_digest = _count_tokens_until_aligned(
        long_texts, encoder, chunk_chars, overlap_chars
    )
    count_udf = make_text_udf(documents.sparkSession, encoder.count, "bigint")
    sizes = texts.withColumn("whole", count_udf(expr(f"if({is_long}, NULL, text)")))
    sizes = materialize(
        project(
            sizes,
            "doc_id",
            "text_digest",
            "whole",
            n_bytes="bigint(octet_length(text))",
        )
    )
    short_counts = derive(
        sizes.filter("text_digest IS NULL"),
        n_tokens="whole",
        n_chunks="1L",
        overlap_chars="0L",
    )
    long_counts = salted_left_join(
        sizes.filter("text_digest IS NOT NULL"),
        counts_by_digest,
        "text_digest",
        "doc_id",
    )
    columns = ["doc_id", "n_bytes", "n_tokens", "n_chunks", "overlap_chars"]
    return short_counts.select(columns).union(long_counts.select(columns))
