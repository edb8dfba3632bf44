"""Catalog maintenance: a shared snapshot, the validated device register, and device changes and history."""

from pyspark.sql import DataFrame

from fluewatch.operators.catalog import (
    Catalog,
    get_registered_devices,
    rejected_devices,
)
from fluewatch.operators.devices import (
    change_states,
    device_history,
    initial_states,
    latest_states,
    rejected_changes,
)
from fluewatch.sources.inputs import SNAPSHOT_TABLES
from fluewatch.sources.schemas import INPUT_SCHEMAS
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table

_DEVICE = INPUT_SCHEMAS["t_device"]

DEVICE_REGISTER = Table("device_register", f"{_DEVICE}, is_stack boolean")
REJECTED_DEVICES = Table("rejected_devices", f"{_DEVICE}, reason string")
DEVICE_STATES = Table(
    "device_states",
    f"{_DEVICE}, changed_at timestamp, change_id bigint, is_deleted boolean",
)
REJECTED_CHANGES = Table(
    "rejected_changes", f"{INPUT_SCHEMAS['device_changes']}, reason string"
)
DEVICE_HISTORY = Table(
    "device_history", f"{_DEVICE}, valid_from timestamp, valid_to timestamp"
)


def snapshot_catalog(store: TableStore, catalog: Catalog) -> None:
    """Copy the three catalog tables unchanged, overwriting the previous snapshot in a single commit."""
    sources = (catalog.signals, catalog.links, catalog.devices)
    store.commit(*(table.overwrite(df) for table, df in zip(SNAPSHOT_TABLES, sources)))


def register_devices(store: TableStore, catalog: Catalog) -> None:
    """Write the registered devices and quarantine the rejected rows."""
    register_write = DEVICE_REGISTER.overwrite(get_registered_devices(catalog))
    store.commit(register_write, REJECTED_DEVICES.overwrite(rejected_devices(catalog)))


def merge_device_changes(
    store: TableStore, catalog: Catalog, changes: DataFrame
) -> None:
    """Merge a batch of changes into the device state table, which is seeded from the catalog's registered devices.

    Each row records the change that produced it, so the merge is idempotent and batches can arrive out of order.
    """
    current_states = (
        store.read(DEVICE_STATES)
        if store.has(DEVICE_STATES)
        else initial_states(get_registered_devices(catalog))
    )
    store.commit(
        DEVICE_STATES.overwrite(
            latest_states(current_states.unionByName(change_states(changes)))
        ),
        REJECTED_CHANGES.append(
            store.unseen(REJECTED_CHANGES, rejected_changes(changes), ["change_id"])
        ),
    )


def rebuild_device_history(
    store: TableStore, catalog: Catalog, changes: DataFrame
) -> None:
    """Rebuild the SCD Type 2 history from the full change log, since a late-arriving change can split any version."""
    store.commit(
        DEVICE_HISTORY.overwrite(
            device_history(get_registered_devices(catalog), changes)
        )
    )
