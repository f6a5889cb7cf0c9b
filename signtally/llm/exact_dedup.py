"""Exact deduplication, using a three-stage aggregation to avoid skew from large duplicate groups.

1. Each task pre-aggregates the duplicates within each of its batches.
2. The local groups are merged by digest and salt, which spreads a hot key across many reducers.
   Each salt covers a bounded number of tasks, so a larger corpus gets more salts.
3. The winning rows of the salted groups are merged by digest.

Every stage also groups by the full content, so digest collisions cannot cause false matches. Only
the winner of a salted group carries the content to the final stage; the result is then joined back
to the group's members. Stage outputs do not depend on row order, so any partition can be safely
recomputed.

An initial scan measures the data volume per digest. Low-volume digests get a single salt, so their
winners need no comparison in the final stage and their content is dropped before it. As a result,
most texts are shuffled only once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signtally.llm.batches import Batches, sizes_to_offsets, split_batches
from signtally.llm.rows import ROW_KEY, row_key, clean_text
from signtally.session import checkpoint_to_shared_folder

IGNORED_BYTES = b" \t\n\v\f\r"
NUM_SALTS = 64
MAX_HOT_DIGESTS = 128
MAX_HEAVY_DIGESTS = 250_000
LOCAL_BYTES = 16 << 20

_MEMBER_BYTES = 16
_LOCAL_GROUPS_SCHEMA = (
    f"digest string, content binary, n_chars int, members array<{ROW_KEY}>"
)

# ``variant`` distinguishes different contents that share a digest and a salt.
_SALT_GROUP_KEYS = ["digest", "salt", "variant"]
_SINGLE_SALT = -1


def sha256_hex(content: bytes) -> str:
    """Return the SHA-256 hex digest of ``content``. This is the default digest function."""
    return hashlib.sha256(content).hexdigest()


def find_duplicate_groups(
    docs: DataFrame,
    num_salts: int = NUM_SALTS,
    digest: Callable[[bytes], str] = sha256_hex,
    max_heavy: int = MAX_HEAVY_DIGESTS,
) -> DataFrame:
    """Assign each row of ``docs`` to a group of exact duplicates and flag the row to keep.

    Returns ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Texts are duplicates if they match after removing ASCII whitespace. Null is treated as empty,
    and there is no length limit. Each group keeps the text with the most code points, breaking ties
    by smallest id, nulls last. Repeated rows are counted separately, and exactly one row per group
    is ``kept``. Other columns are ignored, and empty input yields no rows.

    ``max_heavy`` caps the number of digests broadcast for salting; it does not affect the result.
    """
    df = docs.select(
        row_key(),
        clean_text().cast("binary").alias("data"),
        F.length(clean_text()).alias("n_chars"),
    )
    local_groups = df.mapInArrow(
        partial(_combine_locally, digest=digest), _LOCAL_GROUPS_SCHEMA
    )
    merged = checkpoint_to_shared_folder(
        _merge_winners(_merge_salted(_with_salt(local_groups, num_salts, max_heavy)))
    )

    winners = merged.filter("is_winner").select(
        *_SALT_GROUP_KEYS, "keeper", "group_size"
    )
    members = merged.filter("NOT is_winner").select(
        *_SALT_GROUP_KEYS, "members", "leads"
    )
    joined = members.join(winners, _SALT_GROUP_KEYS)
    return joined.select("*", F.posexplode("members").alias("place", "key")).selectExpr(
        "key",
        "key.doc_id",
        "keeper.claim.doc_id AS keep_id",
        "group_size",
        "salt = keeper.salt AND leads AND place = 0 AS kept",
        "digest",
    )


def get_task_salt(partition_id: Column, num_salts: int = NUM_SALTS) -> Column:
    """Assign tasks to salts round-robin, starting a new set of ``num_salts`` when one is full."""
    return (
        F.floor(partition_id / (num_salts * MAX_HOT_DIGESTS)).cast("int") * num_salts
        + partition_id % num_salts
    )


def _with_salt(local_groups: DataFrame, num_salts: int, max_heavy: int) -> DataFrame:
    """Salt recurring digests that each account for more than 1 / ``max_heavy`` of all bytes.

    Fewer than ``max_heavy`` digests can exceed this threshold, which bounds the broadcast.
    """
    digest_hash = F.xxhash64("digest")
    size_bytes = F.sum(F.length("content") + _MEMBER_BYTES * F.size("members")).alias(
        "load"
    )
    digest_stats = checkpoint_to_shared_folder(
        local_groups.groupBy(digest_hash.alias("heavy")).agg(
            F.count("*").alias("n"), size_bytes
        )
    )
    threshold = digest_stats.agg(F.sum("load") / max_heavy).scalar()
    heavy_keys = digest_stats.filter(
        (F.col("n") > 1) & (F.col("load") > threshold)
    ).select("heavy")
    flagged = local_groups.join(
        F.broadcast(heavy_keys), digest_hash == F.col("heavy"), "left"
    )
    salt = F.when(F.isnull("heavy"), _SINGLE_SALT).otherwise(
        get_task_salt(F.spark_partition_id(), num_salts)
    )
    return flagged.withColumn("salt", salt).drop("heavy")


def _merge_salted(local_groups: DataFrame) -> DataFrame:
    """Return the local groups without their content, plus one winner row per salted group."""
    first_id = F.col("members")[0]["doc_id"]
    sort_key = F.struct(-F.col("n_chars"), first_id.isNull(), first_id.alias("doc_id"))
    variant = F.dense_rank().over(
        Window.partitionBy("digest", "salt").orderBy("content")
    )
    group_window = Window.partitionBy(_SALT_GROUP_KEYS)
    ranked = local_groups.withColumns(
        {"claim": sort_key, "variant": variant}
    ).withColumns(
        {
            "leads": F.row_number().over(group_window.orderBy("claim")) == 1,
            "salt_size": F.sum(F.size("members")).over(group_window),
        }
    )
    winner_flags = F.when(F.col("leads"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_winner = F.col("is_winner")
    return ranked.withColumn("is_winner", F.explode(winner_flags)).withColumns(
        {
            "content": F.when(
                is_winner & (F.col("salt") != _SINGLE_SALT), F.col("content")
            ),
            "members": F.when(~is_winner, F.col("members")),
        }
    )


def _merge_winners(salted_groups: DataFrame) -> DataFrame:
    """Add the global ``keeper`` and ``group_size`` to each salted group's winner row.

    Only winners that still carry content are compared across salts.
    """
    isolation_key = F.when(
        F.isnull("content"), F.struct("salt", "variant", "is_winner")
    )
    group_window = Window.partitionBy("digest", "apart", "content")
    return salted_groups.withColumn("apart", isolation_key).select(
        *_SALT_GROUP_KEYS,
        *("is_winner", "members", "leads"),
        F.min(F.struct("claim", "salt")).over(group_window).alias("keeper"),
        F.sum("salt_size").over(group_window).alias("group_size"),
    )


def _combine_locally(batches: Batches, digest: Callable[[bytes], str]) -> Batches:
    """Emit one row per distinct content in each batch, with the preferred member listed first."""
    for batch in split_batches(batches, "data", LOCAL_BYTES):
        ids, n_chars = (
            batch["key"].field("doc_id").to_pylist(),
            batch["n_chars"].to_pylist(),
        )
        groups = defaultdict(list)
        for i, data in enumerate(batch["data"].to_pylist()):
            groups[data.translate(None, IGNORED_BYTES)].append(i)
        for indices in groups.values():
            indices.sort(key=lambda i: (-n_chars[i], ids[i] is None, ids[i] or 0))
        members = batch["key"].take([i for indices in groups.values() for i in indices])
        offsets = pa.array(
            sizes_to_offsets([len(indices) for indices in groups.values()]), pa.int32()
        )
        yield pa.record_batch(
            {
                "digest": pa.array(map(digest, groups), pa.string()),
                "content": pa.array(list(groups), pa.binary()),
                "n_chars": batch["n_chars"].take(
                    [indices[0] for indices in groups.values()]
                ),
                "members": pa.ListArray.from_arrays(offsets, members),
            }
        )
