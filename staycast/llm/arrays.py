"""Small NumPy helpers for the ragged arrays inside tasks."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of its segment for every element of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start, as many as its length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the rows of each segment, zero for an empty one. The segments cover all rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def to_padded_blocks(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Segments as rows of ``width`` values, the last of each filled up with zeros, and each one's number of rows."""
    rows = -(-lengths // width)
    used = np.full(rows.sum(), width, np.int32)
    used[np.cumsum(rows)[rows > 0] - 1] = (lengths[rows > 0] - 1) % width + 1
    blocks = np.zeros((len(used), width), values.dtype)
    blocks[np.arange(width, dtype=np.int32) < used[:, None]] = values
    return blocks, rows


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one pseudo-random map of 64-bit integers: one step of SplitMix64, with its published constants."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
