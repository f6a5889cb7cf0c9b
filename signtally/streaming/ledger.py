"""Streaming upserts of offset commits into the offset ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.operators.commits import latest_positions
from signtally.schemas import LEDGER_SCHEMA
from signtally.sources.tables import Batch, Table
from signtally.streaming.runner import Schedule, run_stream


def apply_commit_stream(
    commits: DataFrame,
    initial_ledger: DataFrame,
    folder: str,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Apply a stream of commits to a copy of ``initial_ledger``.

    Each row stores the ``batch_time`` of the commit that set it, so a late or duplicate commit
    cannot overwrite a newer one. Initial rows have a null ``batch_time``, so any commit overwrites
    them.
    """
    schema = f"{LEDGER_SCHEMA}, batch_time timestamp_ntz"
    table = Table(commits.sparkSession, f"{folder}/ledger", schema, latest_positions)
    if not table.write_count():
        table.write(initial_ledger.withColumn("batch_time", F.lit(None)))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.write(latest_positions(batch_df), batch)

    run_stream(commits, upsert_batch, folder, schedule)
    return table.read()
