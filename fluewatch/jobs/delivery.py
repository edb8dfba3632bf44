"""Sync the outbox to consumers: upsert new and changed messages, and delete removed ones.

Delivery state is kept in a separate store, so this job only reads the reports and can run
concurrently with the job that publishes them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import from_epoch
from fluewatch.jobs.reports import OUTBOX
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, partition_by_day

_DELIVERY_SCHEMA = "delivery int, topic string, key string, action string, n_records bigint, value string"

SINK_LOG = Table("log", _DELIVERY_SCHEMA)
_PENDING_MESSAGES = Table("due", _DELIVERY_SCHEMA)
_DELIVERED_DIGESTS = Table(
    "held",
    "topic string, key string, hour_start timestamp, digest string",
    partition_by_day("hour_start"),
)
_FOLDERS = "offered_folders"
_PREPARED = "prepared_delivery"
_SENT = "sent_delivery"

# Called with a delivery's entries and ID. Delivery is at-least-once: an interrupted run may resend the same one.
Sink = Callable[[DataFrame, int], None]


def file_sink(log_store: TableStore) -> Sink:
    """Return a sink that appends each delivery to `SINK_LOG` exactly once."""

    def send(entries: DataFrame, delivery_id: int) -> None:
        if delivery_id > log_store.progress.get(_SENT, 0):
            log_store.commit(
                SINK_LOG.append(entries).in_place(), progress={_SENT: delivery_id}
            )

    return send


def spark_sink(format_name: str, options: Mapping[str, str]) -> Sink:
    """Return a sink that appends topic, key and value in any Spark format. In a compacted Kafka topic, a null value is a tombstone."""

    def send(entries: DataFrame, delivery_id: int) -> None:
        entries.select("topic", "key", "value").write.format(format_name).options(
            **options
        ).mode("append").save()

    return send


def deliver_outbox(store: TableStore, state_store: TableStore, sink: Sink) -> None:
    """Retry any interrupted delivery, then send a new one if the outbox has changed since."""
    _send_pending_delivery(state_store, sink)
    folders_by_hour = {
        hour: store.folders(OUTBOX, [hour]) for hour in store.partitions(OUTBOX)
    }
    if folders_by_hour != state_store.progress.get(_FOLDERS):
        _prepare_delivery(store, state_store, folders_by_hour)
        _send_pending_delivery(state_store, sink)


def _send_pending_delivery(state_store: TableStore, sink: Sink) -> None:
    if (delivery_id := state_store.progress.get(_PREPARED)) != state_store.progress.get(
        _SENT
    ):
        sink(state_store.read(_PENDING_MESSAGES), delivery_id)
        state_store.commit(progress={_SENT: delivery_id})


def _prepare_delivery(
    store: TableStore, state_store: TableStore, folders_by_hour: Mapping[str, list[str]]
) -> None:
    """Stage the next delivery by diffing only the changed hours against the digests of delivered messages."""
    previous_folders = state_store.progress.get(_FOLDERS, {})
    delivery_id = state_store.progress.get(_PREPARED, 0) + 1
    changed_hours = [
        int(hour)
        for hour in {*previous_folders, *folders_by_hour}
        if previous_folders.get(hour) != folders_by_hour.get(hour)
    ]
    changed_days = {from_epoch(hour).date() for hour in changed_hours}
    digests = state_store.read(_DELIVERED_DIGESTS, changed_days)
    is_changed_hour = F.unix_seconds("hour_start").isin(changed_hours)
    messages = store.read(OUTBOX, changed_hours).withColumn(
        "digest", F.sha2("value", 256)
    )
    sent_digests = digests.filter(is_changed_hour).select(
        "topic", "key", F.unhex("digest").alias("sent_digest")
    )
    action = F.when(F.col("value").isNull(), "delete").otherwise("put")
    entries = (
        messages.join(sent_digests, ["topic", "key"], "full")
        # Digests do not compress, so recompute them after the join instead of shuffling them with the messages.
        .filter(~F.unhex(F.sha2("value", 256)).eqNullSafe(F.col("sent_digest")))
        .withColumns({"delivery": F.lit(delivery_id), "action": action})
        .fillna({"n_records": 0})
    )
    digests = digests.filter(~is_changed_hour).unionByName(
        messages.select(*_DELIVERED_DIGESTS.columns)
    )
    progress = {_FOLDERS: folders_by_hour, _PREPARED: delivery_id}
    state_store.commit(
        _PENDING_MESSAGES.overwrite(entries).in_place(),
        _DELIVERED_DIGESTS.replace(digests, changed_days).in_place(),
        progress=progress,
    )
