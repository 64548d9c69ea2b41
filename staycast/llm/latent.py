"""Latent semantic analysis of passages using a distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

The matrix ``A`` has one L2-normalised TF-IDF row, with binary term frequencies, per corpus or query passage. It is
never materialized. One scan of the term ids sums the rows with random signs into a low-dimensional sketch of the row
space, and each subsequent scan multiplies the sketch by ``A`` and its transpose. Only these products, whose size is
proportional to the vocabulary, are aggregated across tasks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staycast.llm.arrays import (
    to_padded_blocks,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from staycast.llm.frames import make_text_udf
from staycast.llm.text import Words, binary_array, byte_view
from staycast.operators.vectors import tree_aggregate
from staycast.runtime import SEED, materialize, temporary_tables

PASSAGE_WORDS = 32
EMBEDDED_WORDS = PASSAGE_WORDS // 2
HASHED_TERMS = 1 << 12

_OVERSAMPLING = 16
# Query passages are few and heavily weighted, so each is spread over several columns of the sketch.
_SIGNS_PER_QUERY_PASSAGE = 16
_EIGENVALUE_TOLERANCE = 1e-7
_PASSAGE_BATCH_SIZE = 16_384
_CACHE_BLOCK_ROWS = 1024
_SUM_BLOCK_SIZE = 16


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to term ids: 0 is padding, query words get unique ids, and the rest share ``HASHED_TERMS`` buckets."""

    sought: np.ndarray

    @classmethod
    def of(cls, *query_words: Words) -> "Vocabulary":
        return cls(np.unique(np.concatenate([words.hashes() for words in query_words])))

    @property
    def size(self) -> int:
        return 1 + len(self.sought) + HASHED_TERMS

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.size)

    def terms(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        query_term_ids = (
            pc.index_in(pa.array(hashes), pa.array(self.sought))
            .fill_null(-1)
            .to_numpy()
        )
        bucket_ids = len(self.sought) + (hashes & HASHED_TERMS - 1).astype(np.int32)
        return (1 + np.where(query_term_ids >= 0, query_term_ids, bucket_ids)).astype(
            self.dtype
        )

    def packed_terms(self, texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        return binary_array(self.terms(words), words.first)

    def passages(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Split a batch of ``packed_terms`` into matrices with one row of distinct term ids per passage."""
        data, offsets = byte_view(batch["terms"])
        rows, _ = to_padded_blocks(
            data.view(self.dtype),
            np.diff(offsets) // self.dtype.itemsize,
            PASSAGE_WORDS,
        )
        return np.array_split(
            deduplicate_terms(rows), len(rows) // _PASSAGE_BATCH_SIZE + 1
        )


def deduplicate_terms(rows: np.ndarray) -> np.ndarray:
    """Replace duplicate terms in each row with padding, so that a repeated word cannot dominate a passage."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:] *= rows[:, 1:] != rows[:, :-1]
    return rows


def sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the table rows selected by each row of ``indices``, in blocks small enough to fit in the CPU cache."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    step = _CACHE_BLOCK_ROWS // indices.shape[1]
    for start in range(0, len(indices), step):
        table.take(indices[start : start + step].T, axis=0).sum(
            0, table.dtype, out=sums[start : start + step]
        )
    return sums


def _quantize_int16(
    table: np.ndarray, max_summands: int, axis: int | None = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the table quantized to int16, along with its scale.

    Leaves headroom to sum ``max_summands`` rows without overflow. Using 16 bits halves the memory traffic of sums.
    """
    scale = np.maximum(np.abs(table).max(axis=axis), 1e-30) / (
        np.iinfo(np.int16).max // max_summands
    )
    return np.rint(table / scale).astype(np.int16), scale


def _sum_segments(
    table: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply ``sum_rows`` to variable-length segments by tree reduction. Row 0 of the integer table must be zero."""
    blocks, block_counts = to_padded_blocks(indices, lengths, _SUM_BLOCK_SIZE)
    partial_sums = sum_rows(table, np.pad(blocks, ((1, 0), (0, 0))))
    first_block = lengths_to_offsets(block_counts)[:-1] + 1
    is_multi_block = block_counts > 1
    sums = partial_sums[first_block * (block_counts > 0)].astype(np.int32)
    if is_multi_block.any():
        pending_sums = partial_sums[
            np.append(
                0,
                concat_ranges(
                    first_block[is_multi_block], block_counts[is_multi_block]
                ),
            )
        ].astype(np.int32)
        sums[is_multi_block] = _sum_segments(
            pending_sums, np.arange(1, len(pending_sums)), block_counts[is_multi_block]
        )
    return sums


def _count_passage_frequencies(size: int, passages: np.ndarray) -> np.ndarray:
    """Count the passages containing each term. Index 0, the padding term, holds the total number of passages."""
    counts = np.bincount(passages.ravel(), minlength=size)
    counts[0] = len(passages)
    return counts


def _square_norms(idf: np.ndarray, passages: np.ndarray) -> np.ndarray:
    return np.square(idf)[passages].sum(axis=1, keepdims=True)


def _sketch(
    idf: np.ndarray, width: int, repeats: int, passages: np.ndarray
) -> np.ndarray:
    """Multiply ``A.T`` by a sparse random sign matrix with ``repeats`` entries per passage, seeded by its terms."""
    weights = idf[passages] / np.sqrt(repeats * _square_norms(idf, passages))
    sketch = np.zeros(len(idf) * width, "f")
    hashes = splitmix64(np.arange(len(idf)) + SEED)[passages].sum(axis=1, keepdims=True)
    for _ in range(repeats):
        hashes = splitmix64(hashes)
        flat_indices = passages.astype(np.int64) * width + (hashes % width).astype(
            np.int64
        )
        np.add.at(
            sketch,
            flat_indices.ravel(),
            np.where(hashes >> 63, weights, -weights).ravel(),
        )
    return sketch.reshape(-1, width)


def _gram_product(
    idf: np.ndarray, basis: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` holds the L2-normalised TF-IDF rows of ``passages``."""
    weighted_basis, basis_scale = _quantize_int16(
        idf[:, None] * basis, passages.shape[1]
    )
    projected = np.pad(
        sum_rows(weighted_basis, passages) / _square_norms(idf, passages),
        ((1, 0), (0, 0)),
    )
    projected, projection_scale = _quantize_int16(projected, _SUM_BLOCK_SIZE)
    rows_by_term = (
        np.argsort(passages, axis=None, kind="stable") // passages.shape[1] + 1
    )
    sums = _sum_segments(
        projected, rows_by_term, np.bincount(passages.ravel(), minlength=len(idf))
    )
    return np.outer(idf, basis_scale * projection_scale) * sums.astype(np.float32)


def _inverse_root(matrix: np.ndarray) -> np.ndarray:
    """Return a symmetric matrix's eigenvectors divided by the square roots of their eigenvalues.

    Columns are ordered by descending eigenvalue. Near-zero eigenvalues are dropped as rounding noise.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    significant_indices = np.flatnonzero(
        eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues[-1]
    )[::-1]
    return eigenvectors[:, significant_indices] / np.sqrt(
        eigenvalues[significant_indices]
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the left singular vectors of a tall matrix, ordered by descending singular value.

    Only the small Gram matrix is decomposed.
    """
    return matrix @ _inverse_root(matrix.T @ matrix)


@dataclass(frozen=True)
class LatentSpace:
    """Per-term IDF weights and IDF-weighted coordinates along the leading right singular vectors."""

    idf: np.ndarray
    coordinates: np.ndarray

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Embed each row of ``EMBEDDED_WORDS`` term ids. To embed a longer text, sum the vectors of its rows."""
        return sum_rows(self.coordinates, rows).astype(np.float32)


def fit_latent_space(
    documents: DataFrame,
    vocabulary: Vocabulary,
    query_passages: np.ndarray,
    rank: int,
    power_iterations: int = 1,
) -> LatentSpace:
    """Fit a latent space on all document passages and on ``query_passages``, given as padded rows of term ids.

    The query passages get the same total weight as the corpus, so their directions are preserved at any corpus size.
    """
    spark = documents.sparkSession
    query_passages = deduplicate_terms(query_passages)
    with temporary_tables(spark):
        packed_terms_udf = make_text_udf(spark, vocabulary.packed_terms, "binary")
        corpus_df = materialize(
            documents.select(packed_terms_udf("text").alias("terms"))
        )

        def sum_over_corpus(map_fn: partial) -> np.ndarray:
            return tree_aggregate(
                corpus_df,
                lambda batch: sum(map(map_fn, vocabulary.passages(batch))),
                np.add,
                np.zeros(1),
            )

        corpus_counts = sum_over_corpus(
            partial(_count_passage_frequencies, vocabulary.size)
        )
        counts = corpus_counts + _count_passage_frequencies(
            vocabulary.size, query_passages
        )
        idf = np.append(0, np.log((counts[0] + 1) / (counts[1:] + 0.5))).astype(
            np.float32
        )
        width = rank + _OVERSAMPLING
        corpus_weight = len(query_passages) / max(int(corpus_counts[0]), 1)
        product = _sketch(idf, width, _SIGNS_PER_QUERY_PASSAGE, query_passages)
        product += corpus_weight**0.5 * sum_over_corpus(partial(_sketch, idf, width, 1))
        for _ in range(max(power_iterations, 1)):
            basis = _orthonormalize(product)
            product = _gram_product(idf, basis, query_passages)
            product += corpus_weight * sum_over_corpus(
                partial(_gram_product, idf, basis)
            )
    # The final product is itself a better basis; the Nystrom method uses it without an extra scan.
    factor = product @ _inverse_root(basis.T @ product)
    coordinates, _ = _quantize_int16(
        idf[:, None] * _orthonormalize(factor)[:, :rank], EMBEDDED_WORDS, axis=None
    )
    return LatentSpace(idf, coordinates)
