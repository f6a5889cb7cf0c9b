"""Per-key state with user-defined update rules, written as Spark expressions or in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from signtally.operators.lookup import prefilter_by_keys
from signtally.session import persisted
from signtally.sources.tables import Batch, Table, merge_by_upsert
from signtally.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Schedule,
    Sink,
    run_stateful,
    run_stream,
)

# Combining more Arrow batches per call produces fewer summary rows.
_CHUNKS_PER_COMBINE = 20


@dataclass(frozen=True)
class ColumnRule:
    """An update rule for per-key state matching ``schema``, evaluated entirely in the JVM.

    ``summary`` maps names to aggregates over the key's new messages. ``update`` takes a struct of
    these and a struct of the previous state (null for a new key), and returns the new state columns.
    """

    schema: str
    summary: Mapping[str, Column]
    update: Callable[[Column, Column], Mapping[str, Column]]


@dataclass(frozen=True)
class Combiner:
    """Pre-aggregates a chunk of messages with mixed keys into rows of ``schema``, keys included.

    It processes every message, so it uses Arrow tables to avoid a Python object per string.
    """

    schema: str
    combine: Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class PythonRule:
    """An update rule for logic that cannot be written as Spark expressions.

    ``update`` takes one key's new messages and its previous state (a tuple matching ``schema``, or
    ``None``) and returns the new state. It may be called several times per batch, so a key's
    messages need not fit in memory. Timestamps must be in the pandas range, the years 1678 to 2261.
    The rule costs a few milliseconds per key and batch.

    Provide a ``combiner`` for hot keys. It runs before the shuffle, and ``update`` then receives its
    summary rows instead of messages. Without one, all messages for a key go to a single task.
    """

    schema: str
    update: Callable[[pd.DataFrame, tuple | None], tuple]
    combiner: Combiner | None = None


def maintain_state(
    messages: DataFrame,
    keys: Sequence[str],
    rule: ColumnRule | PythonRule,
    folder: str,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Apply ``rule`` to a stream, and return every key's state. State never expires.

    ``folder`` is the job's checkpoint folder: it holds the stream's progress and the state.
    """
    schema = f"{messages.select(*keys).schema.toNullable().toDDL()}, {rule.schema}"
    table = Table(
        messages.sparkSession, f"{folder}/states", schema, merge_by_upsert(*keys)
    )
    if isinstance(rule, ColumnRule):
        run_stream(
            messages, _make_state_upsert_sink(table, keys, rule), folder, schedule
        )
    else:
        state_updates = _stream_state_updates(messages, keys, rule, schema)
        run_stateful(
            state_updates, table, folder, schedule, "update", LARGE_STATE_SETTINGS
        )
    return table.read()


def _make_state_upsert_sink(
    table: Table, keys: Sequence[str], rule: ColumnRule
) -> Sink:
    """Build a sink that joins each batch's summaries to the stored state and upserts the result."""
    summary = F.struct(
        *(aggregate.alias(name) for name, aggregate in rule.summary.items())
    )
    state_columns = dict(rule.update(F.col("_new"), F.col("_previous")))
    join_condition = [F.col(key).eqNullSafe(F.col("_previous")[key]) for key in keys]

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        summaries = batch_df.groupBy(*keys).agg(summary.alias("_new"))
        stored_state = table.read()
        if not table.write_count():
            null_state = F.lit(None).cast(stored_state.schema)
            table.write(
                summaries.withColumn("_previous", null_state).withColumns(
                    state_columns
                ),
                batch,
            )
            return
        with persisted(summaries):
            # Broadcast key hashes, since the keys may be arbitrarily long strings.
            key_hash = F.xxhash64(*keys).alias("_hash")
            candidates = prefilter_by_keys(
                stored_state.select("*", key_hash), summaries.select(key_hash)
            )
            previous_state = candidates.select(
                F.struct(*stored_state.columns).alias("_previous")
            )
            table.write(
                summaries.join(previous_state, join_condition, "left").withColumns(
                    state_columns
                ),
                batch,
            )

    return upsert_batch


def _stream_state_updates(
    messages: DataFrame, keys: Sequence[str], rule: PythonRule, schema: str
) -> DataFrame:
    """Return a stream of the state rows that each batch updates in Spark's state store."""
    columns = StructType.fromDDL(schema).names

    def combine(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk_group := list(islice(chunks, _CHUNKS_PER_COMBINE)):
            yield from rule.combiner.combine(
                pa.Table.from_batches(chunk_group)
            ).to_batches()

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], group_state: GroupState
    ):
        state = group_state.getOption
        for chunk in chunks:
            state = rule.update(chunk, state)
        group_state.update(state)
        yield pd.DataFrame([(*key, *state)], columns=columns)

    input_df = (
        messages.mapInArrow(combine, rule.combiner.schema)
        if rule.combiner
        else messages
    )
    return input_df.groupBy(*keys).applyInPandasWithState(
        update_state, schema, rule.schema, "update", GroupStateTimeout.NoTimeout
    )
