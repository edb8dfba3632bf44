"""Finalize periods using an arrival-time watermark.

An event-time watermark would follow the fastest sensor clock and close hours too early for all other
sensors. The watermark used here, the arrival clock, is the maximum `stored_at` seen so far. It is committed
atomically with a job's output and its state table of open periods, so each batch is read only once.

A reading can be on time according to its timestamps yet arrive after its period has closed, if its file was
delayed or arrived after the feed ended. It is stored in the job's `missed` table with the period it missed.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import MICROS_PER_SECOND
from fluewatch.operators.hourly import merged_total_aggs, value_total_aggs
from fluewatch.operators.readings import add_parsed_value
from fluewatch.plans.lineage import cached
from fluewatch.sources.schemas import INPUT_SCHEMAS
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, Write, partition_by_day
from fluewatch.streaming.feed import ReadingsFeed

# Sentinel watermarks for before the first reading and after the end of the feed, in epoch microseconds.
_BEGINNING, _END = -(2**62), 2**62
_READINGS = Table("readings", INPUT_SCHEMAS["readings"])
_PERIOD_KEYS = ["signal_no", "period_start", "deadline"]


@dataclass(frozen=True)
class BatchProgress:
    """The writes and metadata a job must commit with its output, and the resulting watermark in epoch seconds."""

    writes: Sequence[Write]
    notes: Mapping[str, Any]
    clock_seconds: int


def missed_table(job: str) -> Table:
    return Table(
        f"{job}_missed",
        f"{_READINGS.schema}, period_start timestamp",
        partition_by_day("period_start"),
    )


def build_missed_readings_write(job: str, totals_df: DataFrame) -> Write:
    """Build an append to the job's missed table, expanding each non-null `missed` struct into `n_rows` readings."""
    logging.getLogger(__name__).warning(
        "readings came out of order; see %s", missed_table(job).name
    )
    copy_index = F.explode(F.sequence(F.lit(1), "n_rows"))
    missed_df = totals_df.dropna(subset="missed").select(
        "signal_no", "missed.*", "period_start", copy_index
    )
    return missed_table(job).append(missed_df)


def open_table(job: str) -> Table:
    metrics_ddl = "n_rows bigint, n_valid bigint, value_sum decimal(38,6), max_value decimal(24,6)"
    return Table(
        f"{job}_open",
        f"signal_no string, period_start timestamp, deadline timestamp, {metrics_ddl}",
    )


def process_batch_totals(
    feed: ReadingsFeed,
    store: TableStore,
    job: str,
    assign_periods: Callable[[DataFrame], DataFrame],
    on_batch: Callable[[DataFrame, Column, BatchProgress], None],
    detail: Sequence[str] = (),
) -> None:
    """Call `on_batch` with each batch's totals per sensor, period and `detail` columns, and the updated watermark.

    `assign_periods` returns one row per reading and period, with `period_start` and `deadline`, or one row with a
    null deadline if no period applies. A reading counts toward a period if it was stored before the deadline.
    """
    watermark_key = _clock_metadata_key(job)

    def process_batch(
        readings_df: DataFrame, metadata: Mapping[str, int], is_last: bool
    ) -> None:
        prev_watermark = store.progress.get(watermark_key, _BEGINNING)
        meets_deadline = F.col("stored_at") < F.col("deadline")
        is_missed = meets_deadline & (F.unix_micros("deadline") <= prev_watermark)
        # Readings that count toward no period share one null-keyed group, which only advances the watermark.
        group_keys = [
            F.when(meets_deadline, F.col(name)).alias(name)
            for name in (*_PERIOD_KEYS, *detail)
        ]
        missed_col = F.when(is_missed, F.struct("ts", "val", "stored_at")).alias(
            "missed"
        )
        aggs = (
            *value_total_aggs(),
            F.max("value").alias("max_value"),
            F.max("stored_at").alias("last_arrival"),
        )
        with cached(
            assign_periods(add_parsed_value(readings_df))
            .groupBy(*group_keys, missed_col)
            .agg(*aggs)
        ) as totals_df:
            max_arrival, n_missed = totals_df.agg(
                F.unix_micros(F.max("last_arrival")), F.count("missed")
            ).first()
            watermark = (
                _END
                if is_last
                else max(
                    prev_watermark, _BEGINNING if max_arrival is None else max_arrival
                )
            )
            writes = [build_missed_readings_write(job, totals_df)] if n_missed else []
            on_time_df = totals_df.filter(
                "deadline IS NOT NULL AND missed IS NULL"
            ).drop("missed", "last_arrival")
            on_batch(
                on_time_df,
                F.timestamp_micros(F.lit(watermark)),
                BatchProgress(
                    writes,
                    {**metadata, watermark_key: watermark},
                    watermark // MICROS_PER_SECOND,
                ),
            )

    _process_batches_with_end_flag(feed, store, watermark_key, process_batch)


def _clock_metadata_key(job: str) -> str:
    return f"arrival_clock:{job}"


def _process_batches_with_end_flag(
    feed: ReadingsFeed,
    store: TableStore,
    watermark_key: str,
    process_batch: Callable[[DataFrame, Mapping[str, int], bool], None],
) -> None:
    """Process each batch with an end-of-feed flag. If the feed ends with none flagged, flush with an empty batch."""
    is_one_batch = feed.is_one_batch()
    feed.apply_batches(
        feed.readings(),
        store,
        lambda readings_df, metadata: process_batch(
            readings_df, metadata, is_one_batch
        ),
    )
    if feed.is_final and store.progress.get(watermark_key) != _END:
        process_batch(store.read(_READINGS, []), {}, is_last=True)


def finalize_periods(
    feed: ReadingsFeed,
    store: TableStore,
    job: str,
    assign_periods: Callable[[DataFrame], DataFrame],
    on_close: Callable[[DataFrame, BatchProgress], None],
    build_metadata: Callable[[int], Mapping[str, Any]] | None = None,
) -> None:
    """Pass each period's complete per-sensor totals to `on_close` once, when the watermark reaches its deadline.

    `build_metadata` derives extra metadata from the watermark for every commit, even one that finalizes no readings.
    """
    state_table = open_table(job)

    def close_due_periods(
        totals_df: DataFrame, watermark: Column, progress: BatchProgress
    ) -> None:
        combined_df = store.read(state_table).unionByName(totals_df)
        is_closed = F.col("deadline") <= watermark
        open_groups = combined_df.filter(~is_closed).groupBy(*_PERIOD_KEYS)
        next_state_df = open_groups.agg(
            *merged_total_aggs(), F.max("max_value").alias("max_value")
        )
        metadata = {
            **progress.notes,
            **(build_metadata(progress.clock_seconds) if build_metadata else {}),
        }
        progress = BatchProgress(
            [*progress.writes, state_table.overwrite(next_state_df)],
            metadata,
            progress.clock_seconds,
        )
        if combined_df.filter(is_closed).isEmpty():
            store.commit(*progress.writes, progress=progress.notes)
        else:
            on_close(combined_df.filter(is_closed), progress)
        store.discard_own_superseded(state_table)

    process_batch_totals(feed, store, job, assign_periods, close_due_periods)


def finalize_overlapping_periods(
    feed: ReadingsFeed,
    store: TableStore,
    job: str,
    assign_periods: Callable[[DataFrame], DataFrame],
    on_close: Callable[[DataFrame, Column, DataFrame, BatchProgress], None],
) -> None:
    """Like `finalize_periods`, but for overlapping periods, whose per-sensor totals can outnumber the readings.

    Totals are computed only for periods that stay open. `on_close` receives the batch's unaggregated readings,
    a predicate for those that count toward a period closing now, and those periods' totals from earlier batches.
    """
    watermark_key = _clock_metadata_key(job)
    state_table = open_table(job)

    def process_batch(
        readings_df: DataFrame, metadata: Mapping[str, int], is_last: bool
    ) -> None:
        prev_watermark = store.progress.get(watermark_key, _BEGINNING)
        deadline = F.unix_micros("deadline")
        meets_deadline = F.col("stored_at") < F.col("deadline")
        is_missed = meets_deadline & (deadline <= prev_watermark)
        is_on_time = meets_deadline & (deadline > prev_watermark)
        with cached(add_parsed_value(readings_df)) as batch_df:
            periods_df = assign_periods(batch_df)
            state_df = store.read(state_table)
            aggs = (
                F.unix_micros(F.max("stored_at")),
                F.count_if(is_missed),
                F.min(F.when(is_on_time, deadline)),
            )
            max_arrival, n_missed, min_deadline = periods_df.agg(*aggs).first()
            watermark = (
                _END
                if is_last
                else max(
                    prev_watermark, _BEGINNING if max_arrival is None else max_arrival
                )
            )
            open_totals = periods_df.filter(
                is_on_time & (deadline > watermark)
            ).groupBy(*_PERIOD_KEYS)
            open_totals = open_totals.agg(
                *value_total_aggs(), F.max("value").alias("max_value")
            )
            open_groups = (
                state_df.filter(deadline > watermark)
                .unionByName(open_totals)
                .groupBy(*_PERIOD_KEYS)
            )
            writes = [
                state_table.overwrite(
                    open_groups.agg(
                        *merged_total_aggs(), F.max("max_value").alias("max_value")
                    )
                )
            ]
            if n_missed:
                missed_df = periods_df.filter(is_missed).withColumn(
                    "missed", F.struct("ts", "val", "stored_at")
                )
                writes.append(
                    build_missed_readings_write(
                        job, missed_df.withColumn("n_rows", F.lit(1))
                    )
                )
            progress = BatchProgress(
                writes,
                {**metadata, watermark_key: watermark},
                watermark // MICROS_PER_SECOND,
            )
            closing_df = state_df.filter(deadline <= watermark)
            if (
                min_deadline is None or min_deadline > watermark
            ) and closing_df.isEmpty():
                store.commit(*progress.writes, progress=progress.notes)
            else:
                on_close(
                    batch_df, is_on_time & (deadline <= watermark), closing_df, progress
                )
        store.discard_own_superseded(state_table)

    _process_batches_with_end_flag(feed, store, watermark_key, process_batch)
