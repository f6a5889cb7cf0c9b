"""Column and Python state rules that track each key's ``total`` and first and last ``msg_time``."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.functions.times import epoch, from_epoch_micros, interval_to_micros
from signtally.streaming.state import ColumnRule, Combiner, PythonRule, maintain_state

SCHEMA = "total bigint, first_time timestamp_ntz, last_time timestamp_ntz"

# pandas cannot represent timestamps in the year 9999 or nulls in int64 columns. The Python rule
# therefore uses epoch microseconds, and a key with no timestamps gets first = _NO_TIME_SENTINEL
# and last = -_NO_TIME_SENTINEL.
_MICROS_SCHEMA = "total bigint, first bigint, last bigint"
_NO_TIME_SENTINEL = 2**63 - 1


def build_column_rule() -> ColumnRule:
    """Build the rule from Spark expressions, suitable for any key cardinality."""

    def update_state(
        batch_summary: Column, previous_state: Column
    ) -> dict[str, Column]:
        return {
            "total": batch_summary["n"] + F.zeroifnull(previous_state["total"]),
            "first_time": F.least(batch_summary["first"], previous_state["first_time"]),
            "last_time": F.greatest(batch_summary["last"], previous_state["last_time"]),
        }

    aggregates = {
        "n": F.count("*"),
        "first": F.min("msg_time"),
        "last": F.max("msg_time"),
    }
    return ColumnRule(SCHEMA, aggregates, update_state)


def build_python_rule(key: str) -> PythonRule:
    """Build the Python rule over ``micros`` for a low-cardinality string key, however skewed."""

    def combine(messages: pa.Table) -> pa.Table:
        aggregates = [([], "count_all"), ("micros", "min"), ("micros", "max")]
        keys, totals, min_micros, max_micros = (
            messages.group_by(key, False).aggregate(aggregates).columns
        )
        columns = [
            keys,
            totals,
            min_micros.fill_null(_NO_TIME_SENTINEL),
            max_micros.fill_null(-_NO_TIME_SENTINEL),
        ]
        return pa.table(columns, [key, "total", "first", "last"])

    def update_state(summaries: pd.DataFrame, previous_state: tuple | None) -> tuple:
        total, first, last = previous_state or (
            0,
            _NO_TIME_SENTINEL,
            -_NO_TIME_SENTINEL,
        )
        return (
            total + int(summaries["total"].sum()),
            min(first, int(summaries["first"].min())),
            max(last, int(summaries["last"].max())),
        )

    return PythonRule(
        _MICROS_SCHEMA,
        update_state,
        Combiner(f"{key} string, {_MICROS_SCHEMA}", combine),
    )


def run_python_rule(messages: DataFrame, key: str, folder: str) -> DataFrame:
    """Run the rule from ``build_python_rule`` on a stream and return per-key state as ``SCHEMA``."""
    events = messages.select(
        key, interval_to_micros(F.col("msg_time") - epoch()).alias("micros")
    )
    time_columns = (
        from_epoch_micros(F.when(F.abs(bound) < _NO_TIME_SENTINEL, F.col(bound))).alias(
            f"{bound}_time"
        )
        for bound in ("first", "last")
    )
    return maintain_state(events, [key], build_python_rule(key), folder).select(
        key, "total", *time_columns
    )
