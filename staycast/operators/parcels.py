"""Serialize rows as compressed Arrow batches, so shuffles between Python tasks move batches instead of single rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from staycast.operators.vectors import chunk_by_size, split_batches_by_key

_ROWS_AT_ONCE = 1 << 15


def pack_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Group each chunk of rows by the numeric keys, yielding each group's keys and serialized rows (``parcel``)."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in chunk_by_size(filter(len, batches), len, _ROWS_AT_ONCE):
        table = (
            pa.Table.from_batches(chunk)
            .sort_by([(key, "ascending") for key in keys])
            .combine_chunks()
        )
        for batch in split_batches_by_key(table.to_batches(), *keys):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                # Copy the rows, because a zero-copy slice would also serialize nested values of adjacent rows.
                writer.write_batch(batch.take(np.arange(len(batch))))
            yield pa.record_batch(
                {key: batch[key][:1] for key in keys}
                | {"parcel": [sink.getvalue().to_pybytes()]}
            )


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the ``parcel`` column in order, coalescing small batches."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    payloads = (payload.as_py() for batch in batches for payload in batch["parcel"])
    decoded_batches = (
        pa.ipc.open_stream(payload, options=options).read_next_batch()
        for payload in payloads
    )
    for chunk in chunk_by_size(decoded_batches, len, _ROWS_AT_ONCE // 2):
        yield from pa.Table.from_batches(chunk).combine_chunks().to_batches()
