"""Test that single-hop and multi-hop routing deliver packets intact to their target buckets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext

from fluewatch.llm import packets
from fluewatch.llm.packets import PacketPartitioner, unpack_packets
from tests.llm.corpora import collect_multiset


def generate_random_columns(n_rows: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, (3, n_rows))


def route_by_first_column(n_buckets: int) -> PacketPartitioner:
    return PacketPartitioner(n_buckets, lambda first_column, *_: first_column)


def unpack_by_bucket(batches: list[pa.RecordBatch]) -> dict[int, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {
        bucket: unpack_packets(table.filter(pc.field("bucket") == bucket))
        for bucket in table["bucket"].unique().to_pylist()
    }


@pytest.mark.parametrize(
    "n_buckets, n_hops", [(1, 1), (8, 1), (9, 2), (64, 2), (65, 3), (300, 3)]
)
def test_routes_each_row_to_its_bucket_exactly_once(monkeypatch, n_buckets, n_hops):
    monkeypatch.setattr(packets, "_MOST_PACKETS", 8)
    partitioner = route_by_first_column(n_buckets)
    columns = generate_random_columns(6000)
    partitions = dict(enumerate(np.split(columns, 20, axis=1)))
    for hop in range(n_hops):
        batches = [
            partitioner.packed(*partition, hop=hop) for partition in partitions.values()
        ]
        assert max(map(len, batches)) <= 8
        partitions = unpack_by_bucket(batches)
    actual = sorted(
        (bucket, *row)
        for bucket, partition in partitions.items()
        for row in partition.T.tolist()
    )
    assert actual == sorted(
        ((row[0] % 2**64 >> 32) * n_buckets >> 32, *row) for row in columns.T.tolist()
    )


def test_avoids_small_packets_with_millions_of_buckets():
    assert (
        len(route_by_first_column(10_000_000).packed(*generate_random_columns(500_000)))
        < 500_000 / 100
    )


def test_relay_assignment_is_balanced_and_deterministic(monkeypatch):
    monkeypatch.setattr(packets, "_MOST_PACKETS", 8)
    partitioner = route_by_first_column(64)
    partitions = [np.sort(generate_random_columns(400, seed)) for seed in range(500)]
    batches = [partitioner.packed(*columns) for columns in partitions]
    row_counts = [columns.shape[1] for columns in unpack_by_bucket(batches).values()]
    assert len(row_counts) == 64 and max(row_counts) < 1.5 * np.mean(row_counts)
    assert partitioner.packed(*partitions[0]) == batches[0]


def test_relay_output_is_independent_of_packet_order(monkeypatch):
    monkeypatch.setattr(packets, "_MOST_PACKETS", 8)
    partitioner = route_by_first_column(300)
    batches = [
        partitioner.packed(*generate_random_columns(400, seed)) for seed in range(5)
    ]
    forward_output, reversed_output = (
        partitioner.packed(*unpack_packets(pa.Table.from_batches(ordering)), hop=1)
        for ordering in (batches, batches[::-1])
    )
    assert forward_output == reversed_output


def test_buckets_are_processed_separately_when_task_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(packets, "_MOST_TASKS", 3)
    partitioner = route_by_first_column(40)
    packets_df = spark.createDataFrame(
        pa.Table.from_batches(
            partitioner.packed(*generate_random_columns(2000, seed)) for seed in (0, 1)
        )
    )

    def describe_bucket(bucket_packets: pa.Table) -> pa.Table:
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "n_packets": [len(bucket_packets)],
            }
        )

    bucket_stats = partitioner.delivered(packets_df).applyInArrow(
        describe_bucket, "task long, n_packets long"
    )
    assert collect_multiset(bucket_stats, "task", "n_packets") == {
        (0, 2): 14,
        (1, 2): 13,
        (2, 2): 13,
    }


def test_empty_input_produces_no_packets():
    assert len(route_by_first_column(5).packed(*generate_random_columns(0))) == 0
