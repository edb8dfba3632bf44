"""Anchor selection: sample the suffixes a sparse suffix array needs to find every long repeat.

Each window of the minimum match length, `shortest`, is anchored at its minimizer (the "core"): the substring of
length `core_bytes` with the smallest hash. Identical windows have the same relative anchor position wherever they
occur, as do longer windows that start with them. Consecutive windows that share an anchor form a block. The
block's context is the byte range its windows cover when extended to the maximum match length, `longest`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest, xxh3_64_intdigest

from fluewatch.llm.batches import (
    to_binary_array,
    concat_ranges,
    find_run_starts,
    flatten_text_bytes,
)

# `core` is the minimizer hash, `digest` is the context hash, and `anchor` is relative to the context start.
# Identical consecutive blocks in periodic text are run-length encoded as one row: `copies` blocks ending at `stop`.
BLOCK_SCHEMA = "core long, digest binary, key long, start long, stop long, length int, n_windows int, anchor int, copies long"

_STRIDE = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def blocks_of(
    batches: Iterator[pa.RecordBatch], shortest: int, longest: int, core_bytes: int
) -> Iterator:
    """Convert (key, text) rows to batches of blocks. Each window starts in exactly one block."""
    for batch in batches:
        data, offsets = flatten_text_bytes(batch["text"])
        for chunk_start in range(0, len(data) - shortest + 1, _STRIDE):
            chunk = data[chunk_start : chunk_start + _STRIDE + longest - 1]
            yield _build_block_batch(
                chunk,
                offsets - chunk_start,
                batch["key"],
                shortest,
                longest,
                core_bytes,
            )


def _build_block_batch(
    data: np.ndarray,
    offsets: np.ndarray,
    keys: pa.Array,
    shortest: int,
    longest: int,
    core_bytes: int,
) -> pa.RecordBatch:
    anchors = _sliding_window_argmin(
        _substring_hashes(data[: _STRIDE + shortest - 1], core_bytes),
        shortest - core_bytes + 1,
    )
    text_bounds = np.unique(
        offsets[(offsets > 0) & (offsets < len(anchors) + shortest - 1)]
    )
    crossing_starts = np.maximum(text_bounds - shortest + 1, 0)
    anchors[
        concat_ranges(
            crossing_starts, np.minimum(text_bounds, len(anchors)) - crossing_starts
        )
    ] = -1
    block_bounds = np.append(find_run_starts(anchors), len(anchors))
    is_valid = anchors[block_bounds[:-1]] >= 0
    start = block_bounds[:-1][is_valid]
    n_windows = np.diff(block_bounds)[is_valid]
    content = data.tobytes()
    text_idx = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(start + n_windows + longest - 1, offsets[text_idx + 1])
    extents = zip(start.tolist(), stop.tolist(), n_windows.tolist())
    digests = b"".join([xxh3_128_digest(content[a:b], seed) for a, b, seed in extents])
    digests = np.frombuffer(digests, "V16")
    run_starts = np.union1d(find_run_starts(digests), find_run_starts(text_idx))
    copies = np.diff(run_starts, append=len(start))
    anchor = anchors[start[run_starts]]
    text_idx = text_idx[run_starts]
    minimizer_hashes = [
        xxh3_64_intdigest(content[a : a + core_bytes]) for a in anchor.tolist()
    ]
    return pa.record_batch(
        {
            "core": np.array(minimizer_hashes, np.uint64).view(np.int64),
            "digest": to_binary_array(
                digests[run_starts].view(np.uint8), 16 * np.arange(len(run_starts) + 1)
            ),
            "key": keys.take(text_idx),
            "start": start[run_starts] - offsets[text_idx],
            "stop": stop[run_starts + copies - 1] - offsets[text_idx],
            "length": (stop - start)[run_starts].astype(np.int32),
            "n_windows": n_windows[run_starts].astype(np.int32),
            "anchor": (anchor - start[run_starts]).astype(np.int32),
            "copies": copies,
        }
    )


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes at each position. The hashes only select anchors, so collisions are harmless."""
    hashes, width = data * _HASH_MULTIPLIER, 1
    while width < size:
        step = min(width, size - width)
        left = hashes[:-step]
        hashes = (left ^ (left >> 15)) * _HASH_MULTIPLIER + hashes[step:]
        width += step
    return hashes


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `window_size` hashes."""
    packed_min = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
        width += step
    return packed_min & ((1 << 31) - 1)
