"""Queries on data skew across app codes, users and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.functions import lines
from signtally.operators import skew
from signtally.operators.registrations import registrations
from signtally.plans import sql
from signtally.settings import NUM_SALTS
from signtally.sources.inputs import read_table, read_topic

HOT_SHARE = 0.05


def hot_code_counts(
    spark: SparkSession, data_dir: str, hot_share: float = HOT_SHARE
) -> DataFrame:
    """Return exact registration counts per raw app code, flagging hot keys that can skew a job."""
    signups_df = registrations(read_topic(spark, data_dir))
    label = lines.get_app_label(F.col("app_id")).alias("app_name")
    counts_df = skew.count_with_hot_key_flag(signups_df, "app_id", hot_share)
    return counts_df.select("app_id", label, "n", "is_hot")


HOT_CODES_SQL = f"""{sql.MESSAGES}
SELECT app_id, app_name, count(*) AS n, 20 * count(*) >= (SELECT count(*) FROM signups) AS is_hot
FROM signups GROUP BY app_id, app_name
"""


def salted_counts(
    spark: SparkSession, data_dir: str, salts: int = NUM_SALTS
) -> DataFrame:
    """Count registrations per raw app code, salting every key to spread it across tasks."""
    return skew.count_salted(
        registrations(read_topic(spark, data_dir)), "app_id", salts
    )


def selective_salted_counts(
    spark: SparkSession,
    data_dir: str,
    hot_share: float = HOT_SHARE,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Count registrations per raw app code, salting only the hot keys."""
    signups_df = registrations(read_topic(spark, data_dir))
    return skew.count_salting_hot_keys(signups_df, "app_id", hot_share, salts)


CODE_COUNTS_SQL = f"""{sql.MESSAGES}
SELECT app_id, count(*) AS n FROM signups GROUP BY app_id
"""


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Use a sketch to find users and app codes with at least ``share`` of all registrations."""
    signups_df = registrations(read_topic(spark, data_dir))
    return skew.find_heavy_hitters(signups_df, ["user_id", "app_id"], share)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's load relative to its topic's mean, and its most frequent key."""
    return skew.partition_loads(read_table(spark, data_dir, "topic_messages"))


PARTITION_LOADS_SQL = """
WITH by_key AS (SELECT topic, partition_id, msg_key, count(*) AS n FROM topic_messages GROUP BY ALL)
SELECT topic, partition_id, sum(n)::BIGINT AS n_messages,
       sum(n) / avg(sum(n)) OVER (PARTITION BY topic) AS load_ratio,
       first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_n
FROM by_key GROUP BY topic, partition_id
"""
