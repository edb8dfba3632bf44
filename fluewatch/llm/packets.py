"""Shuffle large numbers of rows, each three longs, to numbered buckets as compressed packets.

Each task sends one packet per bucket. With very many buckets, a packet would hold only a row or two and its
overhead would exceed its payload. In that case the shuffle takes multiple hops: adjacent buckets share a packet,
and the receiving bucket repacks the rows for the next hop.
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from xxhash import xxh3_64_intdigest

from fluewatch.llm.batches import find_run_starts

PACKET_SCHEMA = "bucket int, packet binary"

# A text chunk has over half a million words, so at this limit each packet still has enough rows to compress well.
_MOST_PACKETS = 1 << 13
# Spark keeps metadata for every task, so beyond this limit buckets share tasks and are processed sequentially.
_MOST_TASKS = 1 << 16


class PacketPartitioner:
    """Hash-partition rows into buckets. `hash_fn` takes the three columns and returns a 64-bit hash per row."""

    def __init__(self, n_buckets: int, hash_fn: Callable[..., np.ndarray]):
        self._n_buckets = n_buckets
        self._hash_of = hash_fn
        n_hops = next(n for n in count(1) if _MOST_PACKETS**n >= n_buckets)
        fan_out = math.ceil(n_buckets ** (1 / n_hops))
        self._buckets_per_packet = [
            fan_out**hops_left for hops_left in reversed(range(n_hops))
        ]

    def packed(self, *columns: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Group rows by their destination for this hop and compress each group into a packet.

        Buckets are assigned by the hash's high bits, which compress well after byte transposition.
        """
        buckets = (
            self._hash_of(*columns).view(np.uint64) >> 32
        ) * self._n_buckets >> 32
        packet_ids = (
            buckets.astype(np.min_scalar_type(self._n_buckets))
            // self._buckets_per_packet[hop]
        )
        order = np.argsort(packet_ids, kind="stable")
        compressor = zstandard.ZstdCompressor(level=1)
        packets, routing_rows = [], []
        for row_indices in np.split(order, find_run_starts(packet_ids[order]))[1:]:
            rows = np.column_stack([column[row_indices] for column in columns])
            packets.append(compressor.compress(rows.view(np.uint8).T.tobytes()))
            # Any row's bucket can receive the packet. Choosing by hash balances load and is deterministic on retry.
            routing_rows.append(
                row_indices[xxh3_64_intdigest(packets[-1]) % len(row_indices)]
            )
        return pa.record_batch(
            {
                "bucket": buckets[routing_rows].astype(np.int32),
                "packet": pa.array(packets, pa.binary()),
            }
        )

    def delivered(self, packets: DataFrame) -> GroupedData:
        """Shuffle packets through all hops and return one group per bucket, containing exactly that bucket's rows."""
        for hop in range(1, len(self._buckets_per_packet)):
            packets = self._relayed(packets, hop)
        return self._received(packets)

    def _received(self, packets: DataFrame) -> GroupedData:
        return packets.repartitionById(
            min(self._n_buckets, _MOST_TASKS), "bucket"
        ).groupBy("bucket")

    def _relayed(self, packets: DataFrame, hop: int) -> DataFrame:
        def repack(bucket_packets: pa.Table) -> pa.Table:
            return pa.table(self.packed(*unpack_packets(bucket_packets), hop=hop))

        return self._received(packets).applyInArrow(repack, PACKET_SCHEMA)


def unpack_packets(packets: pa.Table) -> np.ndarray:
    """Decompress packets into their three columns. Row order is independent of the shuffle fetch order."""
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = sorted(packets["packet"].to_pylist())
    byte_planes = (
        np.frombuffer(decompress(payload), np.uint8).reshape(24, -1)
        for payload in payloads
    )
    return np.concatenate([planes.T.copy().view(np.int64) for planes in byte_planes]).T
