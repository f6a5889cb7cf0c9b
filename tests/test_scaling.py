"""Scalability checks that results on small inputs cannot cover: physical plans and per-task load."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signtally.functions.times import from_epoch_seconds
from signtally.operators import batches
from signtally.plans.catalog import QUERIES
from signtally.session import scoped_settings
from signtally.settings import GROUP, TOPIC
from tests.support import add_file, message, sample_dir

# These queries pass rows to user-supplied Python code.
PYTHON_WORKER_QUERIES = {"partition_sink", "stream_app_sightings"}

# This query accumulates a global clock in an unpartitioned window, over just one row per 4,096 reports.
SINGLE_SEQUENCE_QUERIES = {"register_stream_idle"}


@pytest.fixture
def plan_of(spark, capsys, monkeypatch) -> Callable[..., str]:
    """Return a function that captures the plans of a query's result, its writes and each stream's last batch."""

    def wrap_with_explain(method: Callable, explain: Callable) -> Callable:
        def wrapper(self, *args, **kwargs):
            explain(self)
            return method(self, *args, **kwargs)

        return wrapper

    patched_parquet = wrap_with_explain(
        DataFrameWriter.parquet, lambda writer: writer._df.explain("formatted")
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", patched_parquet)
    patched_stop = wrap_with_explain(StreamingQuery.stop, StreamingQuery.explain)
    monkeypatch.setattr(StreamingQuery, "stop", patched_stop)

    def explain_all(name: str, data_dir: str | None = None) -> str:
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
            QUERIES[name](spark, data_dir or sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_all


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Build a topic with 900 partitions plus two outlier partition IDs, some with null or missing stored offsets."""
    folder = tmp_path_factory.mktemp("wide")
    partition_ids = [-4, *range(900), 10**12]
    rows = [
        message(n * 37 % 1000 + step, partition=n)
        for n in partition_ids
        for step in range(3)
    ]
    positions = [
        (n, n * 37 % 1000 + n % 4 if n % 7 else None) for n in partition_ids if n % 11
    ]
    add_file(folder, "topic_messages", rows)
    add_file(
        folder, "offset_manager", [(GROUP, TOPIC, *position) for position in positions]
    )
    return str(folder)


@pytest.fixture
def one_key(spark) -> Iterator[DataFrame]:
    """Yield rows with a single partition ID, group and sender. Disable AQE and auto-broadcast to mimic large input."""
    position = F.col("id") * 1000
    name_cols = {"groupid": F.lit(GROUP), "topic": F.lit(TOPIC)}
    id_cols = dict.fromkeys(["partition_id", "sender_id"], F.lit(0).cast("bigint"))
    position_cols = dict.fromkeys(
        ["msg_offset", "seq_no", "from_offset", "until_offset"], position
    )
    time_cols = dict.fromkeys(
        ["msg_time", "batch_time"], from_epoch_seconds(F.col("id") * 3)
    )
    large_input_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, large_input_settings):
        yield spark.range(50_000).withColumns(
            {**name_cols, **id_cols, **position_cols, **time_cols}
        )


@pytest.mark.parametrize("name", QUERIES)
def test_plan_avoids_cross_joins_python_udfs_and_unpartitioned_windows(plan_of, name):
    plan = plan_of(name)

    unpartitioned_window_pattern = (
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))"
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert name in PYTHON_WORKER_QUERIES or not re.search(
        "EvalPython|InPandas|InArrow", plan
    )
    assert name in SINGLE_SEQUENCE_QUERIES or not re.search(
        unpartitioned_window_pattern, plan
    )


@pytest.mark.parametrize("name", ["stream_on_time_windows", "stream_dedup_totals"])
def test_message_payload_is_not_shuffled_or_sorted(plan_of, name):
    shuffle_and_sort_nodes = re.findall(
        r"\) (?:Exchange|Sort).*\nInput .*", plan_of(name)
    )

    assert shuffle_and_sort_nodes and not any(
        "msg_value" in node for node in shuffle_and_sort_nodes
    )


@pytest.mark.parametrize("name", ["register_stream", "merge_window_counts"])
def test_stored_offset_filter_is_pushed_down_with_many_partitions(
    plan_of, wide_dir, name
):
    pushed_filters = " ".join(re.findall("PushedFilters.*", plan_of(name, wide_dir)))

    assert "GreaterThanOrEqual(msg_offset" in pushed_filters


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("app_totals", "topic:string,msg_value:string"),
        ("sliding_counts", "topic:string,msg_time:timestamp_ntz,msg_value:string"),
        ("batch_offset_ranges", "topic:string,partition_id:bigint,msg_offset:bigint"),
    ],
)
def test_scans_push_down_topic_filter_and_prune_columns(plan_of, name, columns):
    plan = plan_of(name)

    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {columns}
    assert all(
        f"EqualTo(topic,{TOPIC})" in line
        for line in re.findall("PushedFilters.*", plan)
    )
