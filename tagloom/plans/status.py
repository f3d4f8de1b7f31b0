"""Maintain the run status table, which tells readers whether a business day has been fully written.

When the daily job opens a day, the table metadata records the pending delivery and an attempt ID. Only that attempt's
results can close the day, so a rejected or interrupted attempt leaves it incomplete.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame

from tagloom import schemas
from tagloom.operators.deliveries import RunTime, get_latest_delivery_per_day
from tagloom.operators.upsert import upsert_by_key
from tagloom.scaling.bounded import create_local_df
from tagloom.sources.store import Store


def upsert_status(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert rows of `exec_date` and `status`, and return the new table with each day's `merge_action`."""
    merged = upsert_by_key(store.run_status.read(), updates, "exec_date")
    store.run_status.replace(merged)
    return merged


def get_pending_deliveries(store: Store) -> dict[RunTime, str]:
    """Return the attempt ID for each delivery that has opened a day but not yet closed it."""
    return {
        RunTime(micros): attempt_id
        for micros, attempt_id in store.run_status.notes().get("awaited", [])
    }


def open_days(store: Store, deliveries: Collection[RunTime]) -> None:
    """Mark the deliveries' days as incomplete, and start a new attempt for each."""
    attempts = get_pending_deliveries(store) | {
        delivery: uuid.uuid4().hex for delivery in deliveries
    }
    _write_status(
        store,
        deliveries,
        False,
        {
            delivery: attempts[delivery]
            for delivery in get_latest_delivery_per_day(attempts)
        },
    )


def close_days(store: Store, deliveries: Collection[RunTime]) -> None:
    """Mark the deliveries' days as complete."""
    attempts = get_pending_deliveries(store).items()
    _write_status(
        store,
        deliveries,
        True,
        {
            delivery: attempt_id
            for delivery, attempt_id in attempts
            if delivery not in deliveries
        },
    )


def _write_status(
    store: Store,
    deliveries: Collection[RunTime],
    is_complete: bool,
    pending: dict[RunTime, str],
) -> None:
    if not deliveries:
        return
    table = store.run_status
    days = sorted({delivery.day for delivery in deliveries})
    existing = table.read()
    updates = create_local_df(
        store.spark, [(day, is_complete) for day in days], schemas.RUN_STATUS
    )
    merged = existing.filter(~existing.exec_date.isin(days)).unionByName(updates)
    metadata = {
        "awaited": [
            (delivery.micros, attempt_id) for delivery, attempt_id in pending.items()
        ]
    }
    table.replace(merged.hint("rebalance"), metadata)
