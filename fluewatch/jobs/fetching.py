"""Fetch sensor readings from a stored table. Read-only, and does not require the catalog."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import SECONDS_PER_DAY, epoch_seconds
from fluewatch.operators.ranges import (
    REQUEST_COLUMNS,
    get_requested_dates,
    clip_requests,
    join_readings_to_ranges,
    add_unmatched_requests,
)
from fluewatch.plans.lineage import checkpoint, written
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, filter_day_partitions


def fetch_ranges(
    store: TableStore, table: Table, requests: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Return the stored readings that match each distinct request, listing only the requested day partitions.

    With `keep_unanswered`, each request with no matching readings also yields one row.
    """
    if not store.has(table):
        raise FileNotFoundError(f"{store.root} holds no table {table.name}")
    requests = checkpoint(requests.select(*REQUEST_COLUMNS).distinct())
    partition_dates = map(
        datetime.fromisoformat,
        filter_day_partitions(store.partitions(table), None, None),
    )
    day_starts = [
        epoch_seconds(day.replace(tzinfo=timezone.utc)) for day in partition_dates
    ] or [0]
    clipped_requests = clip_requests(
        requests,
        *(
            F.timestamp_seconds(F.lit(bound))
            for bound in (day_starts[0], day_starts[-1] + SECONDS_PER_DAY)
        ),
    )
    matched_readings = join_readings_to_ranges(
        store.read(table, get_requested_dates(clipped_requests)), clipped_requests
    )
    # Finding unmatched requests reads the result again, so materialize it to avoid recomputing the join.
    return (
        add_unmatched_requests(written(matched_readings), requests)
        if keep_unanswered
        else matched_readings
    )
