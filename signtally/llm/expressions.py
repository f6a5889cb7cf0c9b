"""Expression helpers for row-level operators that use only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(exponents, items, scan_step)

    return bind_once(values, scan)


def literal_array(records: Sequence[dict], schema: str) -> Column:
    """Build an array of structs with the given DDL ``schema`` as a single literal in the plan."""
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")


def literal_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame that executors can read without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, schema))
    )
