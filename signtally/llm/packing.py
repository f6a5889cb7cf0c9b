"""Pack tokenised documents into training sequences with little padding and few splits.

Spark builds a histogram of chunk lengths and ``packing_plan`` bin-packs it. Spark then ranks the
chunks within each length and joins them to the plan to find the placement for each rank.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signtally.llm.batches import Batches, split_bytes, sizes_to_offsets
from signtally.llm.bpe import encode_batches
from signtally.llm.packing_plan import GROUPS, Placement, plan_packing
from signtally.llm.rows import doc_id, clean_text
from signtally.llm.shipping import broadcast_model
from signtally.llm.vocabulary import Vocabulary
from signtally.session import checkpoint_to_shared_folder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Return one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` within the
    document, ``length`` and the packed ``ids``. Only a document's first chunk can be shorter than
    ``capacity``. A null or empty text yields one chunk containing only ``end_id``. Null ids and
    duplicate rows pass through, and other columns are ignored.
    """
    load_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    def tokenise_and_chunk(batches: Batches) -> Batches:
        for batch, ids, offsets in encode_batches(batches, load_vocabulary()):
            n_tokens = np.diff(offsets) + 1
            n_chunks = -(-n_tokens // capacity)
            doc_indices = np.repeat(np.arange(batch.num_rows), n_chunks)
            chunk_indices = (
                np.arange(len(doc_indices)) - sizes_to_offsets(n_chunks)[doc_indices]
            )
            ends = (
                n_tokens[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            packed = split_bytes(
                np.insert(ids, offsets[1:], end_id), sizes_to_offsets(lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": packed.cast(pa.binary()),
                }
            )

    return docs.select(doc_id(), clean_text()).mapInArrow(
        tokenise_and_chunk, _CHUNK_SCHEMA
    )


def pack_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Existing columns with those two names are replaced; all others pass through. Duplicate rows are
    placed separately. Chunks of equal length are ordered by row hash, so the layout does not depend
    on the partitioning. Raise ``ValueError`` if a length is null or not between 1 and ``capacity``.
    Empty input returns no rows.
    """
    row_struct = F.struct("*").alias("row")
    rows = checkpoint_to_shared_folder(
        chunks.drop("sequence_id", "offset").select("length", row_struct)
    )
    histogram = rows.groupBy("length").count().limit(capacity + 1).toArrow()
    counts = dict(zip(*histogram.to_pydict().values()))
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")

    plan = _broadcast(
        rows.sparkSession, plan_packing(counts, capacity, groups), *Placement._fields
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    with_plan = (
        _rank_within_length(rows, counts)
        .join(plan, "length")
        .withColumn("nth", relative_rank)
    )
    return with_plan.filter("nth >= 0 AND nth < n_pieces").selectExpr(
        "row.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` in offset order into one unpadded row per ``sequence_id``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(chunks, F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return packed.groupBy("sequence_id").agg(concatenated.alias("ids"))


def _rank_within_length(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Assign each chunk a zero-based rank among the chunks of the same length.

    Lengths can be heavily skewed: half of all chunks may share one. The n chunks of each length are
    salted into about sqrt(n) hash buckets, so both the window within a bucket and the window over
    bucket sizes process only about sqrt(n) rows.
    """
    n_buckets = [(length, math.isqrt(n)) for length, n in counts.items()]
    salted = rows.join(
        _broadcast(rows.sparkSession, n_buckets, "length", "n_lots"), "length"
    )
    salted = salted.select(
        "length", "row", F.pmod(F.xxhash64("row"), "n_lots").alias("lot")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    buckets = salted.groupBy("length", "lot").count()
    buckets = buckets.select(
        "length", "lot", (running_count - F.col("count")).alias("earlier")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy(F.xxhash64("row"))
    )
    rank = (F.col("earlier") + rank_in_bucket - 1).alias("rank")
    return salted.join(buckets, ["length", "lot"]).select("length", "row", rank)


def _broadcast(spark: SparkSession, rows: list[tuple], *column_names: str) -> DataFrame:
    """Broadcast an integer lookup table, whose size depends only on the sequence capacity."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
    )
