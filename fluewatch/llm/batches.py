"""Helpers for converting Arrow batches to NumPy arrays and chunking them to bound task memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and their start offsets, ending with the total length. Nulls count as empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark strings can contain, with U+FFFD."""
    try:
        texts.validate(full=True)
        return texts
    except pa.ArrowInvalid:
        raw_values = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [raw and raw.decode(errors="replace") for raw in raw_values], texts.type
        )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into an Arrow binary array. Offsets are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of whole texts, each covering at most `chunk_bytes` bytes plus one text."""
    offsets = flatten_text_bytes(texts)[1]
    bounds = [*find_run_starts(offsets[:-1] // chunk_bytes).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying `iter_chunk_slices` to its `text` column."""
    yield from (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )
    # Python workers outlive their tasks, so an idle worker would otherwise hold this memory while others run.
    pa.default_memory_pool().release_unused()


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting a small slice of each batch at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch[start : start + 256].columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack rows into batches of about CHUNK_BYTES (inverse of `batches_to_rows`). Only the last column may be large."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
