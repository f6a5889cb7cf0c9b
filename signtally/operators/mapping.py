"""Apply a user-defined filter and record mapper to batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Filter = Column | Callable[[pd.DataFrame], pd.Series]
Mapper = Mapping[str, Column] | Callable[[pd.DataFrame], pd.DataFrame]


def map_records(
    messages: DataFrame, keep: Filter, mapper: Mapper, schema: str
) -> DataFrame:
    """Filter messages with the ``keep`` predicate and map them to rows of ``schema``.

    Prefer Spark expressions, which run entirely in the JVM: a boolean column for ``keep``, and a
    mapping of column names to expressions for ``mapper`` (other ``schema`` fields are copied from
    the message). Either may instead be a Python function that takes a chunk of messages as a
    pandas DataFrame and returns a boolean mask or the output rows, respectively.
    """
    if isinstance(keep, Column):
        filtered = messages.where(keep)
    else:
        filtered = messages.where(
            F.pandas_udf(_as_mask_function(keep), "boolean")(F.struct("*"))
        )

    if isinstance(mapper, Mapping):
        mapped = filtered.withColumns(dict(mapper))
        fields = StructType.fromDDL(schema)
        return mapped.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )

    def map_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(mapper, chunks)

    return filtered.mapInPandas(map_chunks, schema)


def _as_mask_function(
    keep: Callable[[pd.DataFrame], pd.Series],
) -> Callable[[pd.DataFrame], pd.Series]:
    def mask(chunk: pd.DataFrame) -> pd.Series:
        return keep(chunk).astype("boolean")

    return mask
