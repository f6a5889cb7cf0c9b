"""Join group aggregates back to skewed data, where one key may hold a third of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_totals(
    df: DataFrame, totals_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``totals_df``, which is aggregated by the integer column ``join_key``.

    AQE splits a skewed key only if both join inputs come directly from a shuffle, which an
    aggregate on that key does not. Joining on the key's bitwise complement forces another shuffle.
    """
    rekeyed_df = totals_df.withColumn("_complement", F.bitwise_not(join_key)).drop(
        join_key
    )
    return df.join(
        rekeyed_df, F.bitwise_not(join_key) == F.col("_complement"), how
    ).drop("_complement")
