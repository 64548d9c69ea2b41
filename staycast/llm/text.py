"""Vectorized word-level text processing on flat byte buffers within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
    segment_sums,
)

SLICE_BYTES = 2 << 20
SPACE = ord(" ")


def build_byte_table(separators: str, lower: bool = False) -> bytes:
    """Build a translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


_ALPHANUMERIC_ONLY = build_byte_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
_HASH_MULTIPLIER = 3**40
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` to bound temporary memory. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    split_points = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts.slice(start, end - start)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, packed into one buffer with a single space after each word.

    Word ``i`` starts at ``data[bounds[i]]``, and text ``t`` spans the word range ``first[t]:first[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_table: bytes) -> "Words":
        """Translate each byte with ``byte_table``, then split on spaces."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        data, offsets = byte_view(
            pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
        )
        data = np.frombuffer(data.tobytes().translate(byte_table), np.uint8)
        in_word = data != SPACE
        prev_in_word = np.roll(in_word, 1)
        packed = data[in_word | prev_in_word]
        bounds = np.concatenate([[0], np.flatnonzero(packed == SPACE) + 1])
        return cls(
            packed,
            bounds,
            np.searchsorted(np.flatnonzero(prev_in_word & ~in_word), offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array | list[str]) -> "Words":
        """Lowercase the texts and split them into runs of Unicode letters and digits."""
        lowercased = pc.utf8_lower(pa.array(texts, pa.large_string()))
        return cls.split(
            pc.replace_substring_regex(lowercased, _NON_ASCII_SEPARATOR, " "),
            _ALPHANUMERIC_ONLY,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return segment_ids(self.counts)

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one value per word, including its trailing space."""
        return binary_array(self.data, self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode ``to_arrow()`` and return the distinct values and each word's index into them."""
        encoded = pc.dictionary_encode(self.to_arrow())
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds) - 1

        def hash_block(
            word_idx: np.ndarray | slice, offset: np.ndarray | int
        ) -> np.ndarray:
            remaining = (lengths[word_idx] - offset).astype(np.uint64)
            return splitmix64(
                (blocks[starts[word_idx] + offset] << 64 - 8 * np.minimum(remaining, 8))
                ^ remaining * _HASH_MULTIPLIER
            )

        hashes = hash_block(slice(None), 0)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        extra_hashes = hash_block(
            long_word_idx.repeat(n_extra_blocks),
            8 * concat_ranges(np.ones_like(long_word_idx), n_extra_blocks),
        )
        hashes[long_word_idx] += segment_sums(
            extra_hashes, lengths_to_offsets(n_extra_blocks)
        )
        return hashes

    def passages(self, max_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Split each text evenly into the fewest passages of up to ``max_words``. An empty text gets one empty passage.

        Returns the word offsets of the passages and the passage offsets of the texts.
        """
        n_passages = np.maximum(1, -(-self.counts // max_words))
        passage_offsets = lengths_to_offsets(n_passages)
        text_idx = segment_ids(n_passages)
        starts = (
            self.first[text_idx]
            + (np.arange(len(text_idx)) - passage_offsets[text_idx])
            * self.counts[text_idx]
            // n_passages[text_idx]
        )
        return np.append(starts, self.first[-1]), passage_offsets
