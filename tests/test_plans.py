"""Compare skew-handling helpers with naive implementations and check the main physical plans."""

import random
import re
from collections import Counter
from decimal import Decimal
from statistics import median_low
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fluewatch.cli import get_all_queries
from fluewatch.plans import lineage
from fluewatch.plans.components import connected_components
from fluewatch.plans.joins import (
    broadcast_if_small,
    left_join_salting_nulls,
    lookup_join,
)
from fluewatch.plans.medians import (
    with_median_of_large_groups,
    with_median_of_small_groups,
)
from fluewatch.plans.ordering import (
    count_by_key_and_hour,
    choose_slice_seconds,
    add_preceding_value,
    add_running_total,
)
from fluewatch.sources.inputs import InputTables
from tests.plants import (
    build_single_stack_catalog,
    build_small_plant,
    generate_dirty_plant,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    hour,
    make_reading,
    rows,
    write_inputs,
)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark):
    """Return 6,000 skewed fact rows (a third with key 0, some with null keys) and a lookup missing some keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 500)
    lookup = spark.range(450).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("label")
    )
    return spark.range(6000).withColumn("key", key), lookup


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(lopsided, configure, how):
    facts, lookup = lopsided
    configure(LARGE_DATA_CONF)
    assert rows(lookup_join(facts, lookup, ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


def get_largest_task_share(df) -> float:
    partition_counts = Counter(row[0] for row in rows(df, F.spark_partition_id(), "*"))
    return max(partition_counts.values()) / partition_counts.total()


def test_salting_spreads_hot_keys_duplicates_and_null_keys_across_partitions(
    lopsided, configure
):
    facts, lookup = lopsided
    configure(LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"})
    assert get_largest_task_share(facts.join(lookup, "key", "left_semi")) > 1 / 3
    assert (
        get_largest_task_share(lookup_join(facts, lookup, ["key"], "left_semi"))
        < 2 / 16
    )
    duplicate_facts = facts.repartition(40, "id").drop("id")
    assert (
        get_largest_task_share(
            lookup_join(duplicate_facts, lookup, ["key"], "left_semi")
        )
        < 2 / 16
    )
    null_skewed_facts = facts.withColumn("key", F.nullif("key", F.lit(0)))
    assert (
        get_largest_task_share(
            left_join_salting_nulls(null_skewed_facts, lookup, "key", ["id"])
        )
        < 2 / 16
    )


def test_lookup_is_broadcast_only_within_size_threshold(lopsided, configure):
    facts, lookup = lopsided
    configure(
        {
            "spark.fluewatch.broadcastBytes": "100000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert "SortMergeJoin" not in get_final_plan(lookup_join(facts, lookup, ["key"]))
    wide_lookup = lookup.withColumn("text", F.repeat(F.lit("x"), 500))
    assert "SortMergeJoin" in get_final_plan(lookup_join(facts, wide_lookup, ["key"]))


@pytest.mark.parametrize(
    "with_median", [with_median_of_small_groups, with_median_of_large_groups]
)
def test_medians_are_exact(spark, with_median):
    rng = random.Random(0)
    groups = {
        "large": [Decimal(rng.randrange(10**9)) / 10**6 for _ in range(60_000)],
        "too close for doubles": [10**17 + Decimal(n) / 10**6 for n in range(11)],
        "repeats": [Decimal(n) for n in (1, 1, 1, 2, 2, 2)],
        "single": [Decimal(-3)],
    }
    values = [(key, value) for key, group in groups.items() for value in group]
    df = spark.createDataFrame(values, "key string, value decimal(24,6)")
    actual = (
        with_median(df, ["key"], F.col("value"), "median")
        .select("key", "group_size", "median")
        .distinct()
    )
    assert rows(actual) == sorted(
        (key, len(group), median_low(group)) for key, group in groups.items()
    )


def test_preceding_value_carries_across_time_slices(spark):
    rng = random.Random(0)
    times = sorted(rng.sample(range(-(10**8), 10**8), 300))
    events = sorted(
        (rng.choice("ab"), time, rng.choice([None, None, None, time])) for time in times
    )
    df = spark.createDataFrame(events, "key string, micros long, value long")
    actual = add_preceding_value(
        df, "before", F.col("value"), ["key"], F.col("micros"), slice_seconds=3
    )

    def get_preceding_value(key, time):
        return max(
            (v for k, t, v in events if k == key and t < time and v is not None),
            default=None,
        )

    assert rows(actual) == [
        (key, time, value, get_preceding_value(key, time))
        for key, time, value in events
    ]


def test_connected_components_of_chain_star_and_ring_graphs(spark, configure):
    configure(LARGE_DATA_CONF)
    nodes = random.Random(0).sample([f"n{number}" for number in range(400)], 400)
    chain = nodes[:200]
    star = nodes[200:350]
    ring = nodes[350:]
    pairs = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs if p[0] != p[1]], "node string, parent string"
    )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert rows(connected_components(edges)) == sorted(expected)


@pytest.mark.parametrize(
    "rows_per_task, seconds", [(6000, 3600), (5999, 1800), (100, 60), (1, 1)]
)
def test_slice_duration_shrinks_to_fit_rows_per_task(
    spark, configure, rows_per_task, seconds
):
    configure({"spark.fluewatch.rowsPerTask": str(rows_per_task)})
    events = spark.range(6000).select(
        F.lit("fast").alias("key"), F.timestamp_millis(F.col("id") * 600).alias("ts")
    )
    assert choose_slice_seconds(count_by_key_and_hour(events, "key", "ts")) == seconds


@pytest.mark.parametrize("rows_per_task", ["1", "7"])
@pytest.mark.parametrize(
    "name", ["time_weighted_mean", "stuck_signals", "paired_sample_emissions"]
)
def test_slice_duration_does_not_affect_results(
    spark, tmp_path, configure, name, rows_per_task
):
    configure({"spark.fluewatch.rowsPerTask": rows_per_task})
    data_dir = write_inputs(tmp_path, **generate_dirty_plant(seed=4))
    assert_matches_sql(get_all_queries()[name](spark, data_dir), data_dir, name)


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path, configure):
    lineage.get_shared_dir(spark)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({lineage.CHECKPOINT_SETTING: str(tmp_path)})
    assert all(
        str(tmp_path) in file for file in lineage.written(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=lineage.CHECKPOINT_SETTING):
        lineage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "name",
    [
        "align_device_pollutants",
        "local_full_hour_reports",
        "emission_hierarchy",
        "scheduled_run_reports",
        "branch_emissions_as_of",
        "reconcile_report_levels",
        "exceedance_episodes",
        "removal_efficiency",
        "top_emitters",
        "approx_busiest_signals",
        "stuck_signals",
        "time_weighted_mean",
    ],
)
def test_readings_are_partially_aggregated_before_shuffle(
    spark, sample_root, configure, name
):
    configure({"spark.fluewatch.rowsPerTask": "40"})
    lines = get_final_plan(
        get_all_queries()[name](spark, str(sample_root / "sf0.01"))
    ).splitlines()
    scan_indices = [
        i
        for i, line in enumerate(lines)
        if "FileScan" in line and "readings.parquet" in line
    ]
    assert len(scan_indices) == 1
    shuffle_index = max(
        i for i in range(scan_indices[0]) if "Exchange hashpartitioning" in lines[i]
    )
    assert any("partial_" in line for line in lines[shuffle_index : scan_indices[0]])
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", "\n".join(lines)
    )


def test_time_range_filter_is_pushed_down(spark, sample_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        get_all_queries()["signal_range_scan"](spark, str(sample_root / "sf0.001"))
    )
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "stored_at" not in plan and "Exchange hashpartitioning" not in plan


def test_range_partitioned_running_total_matches_plain_window(lopsided, configure):
    configure(LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"})
    facts = lopsided[0].dropna()
    expected = facts.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert rows(
        add_running_total(facts, "total", F.col("id"), ["key"], ["id"])
    ) == rows(expected)


@pytest.mark.parametrize(
    "name, scans",
    [("emissions_by_factory", 1), ("stream_hourly_reports", 1), ("audit_sample", 2)],
)
def test_few_rows_are_shuffled_for_high_volume_sensor(
    spark, tmp_path, rows_moved, name, scans
):
    feed = [make_reading("so2", hour(n / 1000), n) for n in range(24_000)]
    data_dir = write_inputs(tmp_path, **build_single_stack_catalog(), readings=feed)
    with rows_moved() as metrics:
        get_all_queries()[name](spark, data_dir).collect()
    assert metrics["read"] // len(feed) == scans and metrics["shuffled"] < (
        6000 if name == "audit_sample" else 600
    )


@pytest.mark.parametrize("name", ["ingest_raw_cells", "merge_readings"])
def test_each_input_row_is_decoded_once(spark, tmp_path, monkeypatch, name):
    plant = build_small_plant()
    rows_read = spark.sparkContext.accumulator(0)
    read_table = InputTables.table

    def read_and_count(inputs, table_name):
        df = read_table(inputs, table_name)
        return df.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            df.schema,
        )

    monkeypatch.setattr(InputTables, "table", read_and_count)
    get_all_queries()[name](spark, write_inputs(tmp_path, **plant)).collect()
    assert rows_read.value == len(plant["exceed"]) + len(plant["readings"]) * (
        name == "merge_readings"
    )


@pytest.mark.parametrize("n_entries, is_broadcast", [(3, True), (3000, False)])
def test_nested_values_count_towards_broadcast_threshold(
    spark, configure, n_entries, is_broadcast
):
    configure(
        {
            "spark.fluewatch.broadcastBytes": "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    lookup = spark.range(2).withColumn(
        "entries", F.array_repeat(F.struct("id", F.lit("text")), n_entries)
    )
    assert (
        "BroadcastHashJoin"
        in get_final_plan(spark.range(9).join(broadcast_if_small(lookup), "id"))
    ) == is_broadcast
