"""Idempotent batch jobs that maintain the derived tables and the offset ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.jobs.count_store import CountStore
from signtally.operators import per_app
from signtally.operators.offsets import (
    filter_advanced_positions,
    filter_consumed,
    filter_pending,
    repair_positions,
    get_rewind_positions,
)
from signtally.operators.registrations import (
    daily_counts,
    get_rejected_messages,
    tag_apps,
    with_running_total,
)
from signtally.schemas import MESSAGE_KEY, PARTITION_KEY
from signtally.session import checkpoint_to_shared_folder
from signtally.sources.ledger import Ledger
from signtally.sources.tables import Table


def _table_for(df: DataFrame, path: str) -> Table:
    return Table(df.sparkSession, path, df.schema.toNullable().toDDL())


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and return the saved table."""
    table = _table_for(df, path)
    table.replace(df)
    return table.read()


def update_quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Append malformed messages not already in the quarantine table, and return the table."""
    rejected = get_rejected_messages(messages)
    table = _table_for(rejected, path)
    table.write(rejected.join(table.read(), MESSAGE_KEY, "anti"))
    return table.read()


def update_daily_table(signups: DataFrame, path: str) -> DataFrame:
    """Upsert the counts of ``signups`` into the daily table by date, and return the table.

    Other dates are retained, so the running total stays correct after old messages expire from
    the broker.
    """
    new_counts = daily_counts(signups)
    table = _table_for(with_running_total(new_counts), path)
    retained_counts = (
        table.read().select(*new_counts.columns).join(new_counts, "msg_date", "anti")
    )
    table.replace(with_running_total(new_counts.unionByName(retained_counts)))
    return table.read()


def merge_pending(
    ledger: Ledger, messages: DataFrame, group: str, topics: Sequence[str], path: str
) -> DataFrame:
    """Merge a consumer group's pending messages into its window counts and advance its offsets.

    A missing table is first backfilled from the messages that the ledger marks as consumed. After
    that, the table's own offsets determine what is pending, so a failure before the ledger write
    cannot cause double counting on a rerun. Returns each window's count after the merge (``n``)
    and before it (``n_before``).
    """
    subscribed = messages.filter(F.col("topic").isin(*topics))
    store = CountStore(messages.sparkSession, path)
    stored_offsets = ledger.positions(group, topics)
    if store.is_empty():
        store.add(tag_apps(filter_consumed(subscribed, stored_offsets)))
    before = store.read()
    store.add(tag_apps(filter_pending(subscribed, before.positions())))
    after = store.read()
    ledger.store(group, filter_advanced_positions(after.positions(), stored_offsets))
    previous_counts = before.wide_windows().toDF(
        "window_start", *per_app.columns("n_before")
    )
    comparison = (
        after.wide_windows().join(previous_counts, "window_start", "left").fillna(0)
    )
    return per_app.unpivot_apps(comparison, "n_before", "n")


def repair_offsets(ledger: Ledger, messages: DataFrame) -> DataFrame:
    """Reset offsets the broker cannot serve to the earliest available, and report on every row."""
    report = checkpoint_to_shared_folder(repair_positions(ledger.read(), messages))
    changed = report.filter(
        ~F.col("repaired_offset").eqNullSafe(F.col("stored_offset"))
    )
    ledger.upsert(changed.withColumnRenamed("repaired_offset", "until_offset"))
    return report


def rewind_group(
    ledger: Ledger,
    messages: DataFrame,
    group: str,
    topics: Sequence[str],
    lookback_seconds: int,
) -> DataFrame:
    """Rewind a group to replay the topics' last ``lookback_seconds``; return the offset changes."""
    subscribed = messages.filter(F.col("topic").isin(*topics))
    old_offsets = ledger.positions(group, topics).withColumnRenamed(
        "until_offset", "old_offset"
    )
    updates = checkpoint_to_shared_folder(
        get_rewind_positions(subscribed, lookback_seconds).join(
            old_offsets, PARTITION_KEY, "left"
        )
    )
    ledger.store(group, updates)
    new_offset = F.col("until_offset").alias("new_offset")
    return updates.select(*PARTITION_KEY, "old_offset", new_offset, "n_to_read")
