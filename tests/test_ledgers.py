"""Tests for the folder- and database-backed offset ledgers. Names and credentials are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from signtally.jobs.upkeep import repair_offsets, rewind_group
from signtally.schemas import LEDGER_SCHEMA, POSITIONS_SCHEMA
from signtally.session import scoped_settings
from signtally.settings import GROUP, TOPIC
from signtally.sources.jdbc import SETTINGS_PREFIX, Database, SqlLedger
from signtally.sources.ledger import FolderLedger, Ledger
from tests.support import make_df, message, messages, sort_rows, collect_sorted

SIMILAR_GROUP_IDS = [f"{GROUP} ", GROUP.upper(), "x' OR '1' = '1", 'a"b\\']
OTHER_GROUP_ROWS = [
    (group, TOPIC, 0, 11 + index) for index, group in enumerate(SIMILAR_GROUP_IDS)
]
STORED_ROWS = [
    (GROUP, TOPIC, 0, 20),
    (GROUP, TOPIC, 1, None),
    (GROUP, "other", 0, 2**40),
    *OTHER_GROUP_ROWS,
]


@pytest.fixture
def database(spark) -> Database:
    return Database.in_process(spark)


@pytest.fixture(params=["folder", "database"])
def ledger(request, tmp_path) -> Ledger:
    if request.param == "folder":
        return FolderLedger.copy_of(make_df(STORED_ROWS, LEDGER_SCHEMA), str(tmp_path))
    return SqlLedger.copy_of(
        make_df(STORED_ROWS, LEDGER_SCHEMA), request.getfixturevalue("database")
    )


def test_positions_are_scoped_to_consumer_group(ledger):
    assert collect_sorted(ledger.positions(GROUP, [TOPIC])) == [
        (TOPIC, 0, 20),
        (TOPIC, 1, None),
    ]
    assert collect_sorted(ledger.positions("unknown", [TOPIC])) == []
    for group, *position in OTHER_GROUP_ROWS:
        assert collect_sorted(ledger.positions(group, [TOPIC, "other"])) == [
            tuple(position)
        ]


@pytest.mark.parametrize(
    "direct_rows", [0, 10], ids=["many positions", "few positions"]
)
def test_store_upserts_positions_and_preserves_other_rows(
    ledger, monkeypatch, direct_rows
):
    monkeypatch.setattr(SqlLedger, "MAX_DIRECT_ROWS", direct_rows)
    updates_df = make_df([(TOPIC, 0, 5), (TOPIC, -3, 9)], POSITIONS_SCHEMA)

    ledger.store(GROUP, updates_df)
    ledger.store(GROUP, updates_df)

    expected = [(GROUP, TOPIC, 0, 5), (GROUP, TOPIC, -3, 9), *STORED_ROWS[1:]]
    assert collect_sorted(ledger.read()) == sort_rows(expected)


def test_failed_upsert_leaves_ledger_unchanged(ledger):
    failing_expr = F.when(F.col("partition_id") == 1, F.raise_error("lost")).otherwise(
        0
    )

    with pytest.raises(PySparkException, match="lost"):
        ledger.upsert(
            make_df(STORED_ROWS, LEDGER_SCHEMA)
            .repartition(4)
            .withColumn("until_offset", failing_expr)
        )

    assert collect_sorted(ledger.read()) == sort_rows(STORED_ROWS)


def test_repair_offsets_is_idempotent(ledger):
    messages_df = messages(message(12), message(13), message(4, partition=1))

    first_repair_df = repair_offsets(ledger, messages_df)
    second_repair_df = repair_offsets(ledger, messages_df)

    assert collect_sorted(
        first_repair_df.filter(F.col("groupid") == GROUP).drop("groupid")
    ) == [
        ("other", 0, 2**40, "no_messages", 2**40),
        (TOPIC, 0, 20, "ahead", 12),
        (TOPIC, 1, None, "unset", 4),
    ]
    assert collect_sorted(ledger.read()) == collect_sorted(
        first_repair_df.drop("stored_offset", "status")
    )
    assert collect_sorted(second_repair_df.select("status").distinct()) == [
        ("no_messages",),
        ("ok",),
    ]


def test_rewind_affects_only_given_group_and_topics(ledger):
    messages_df = messages(
        message(1, second=0),
        message(2, second=100),
        message(3, second=0),
        message(8, second=None, partition=1),
        message(0, second=9999, topic="other"),
    )

    rewind_df = rewind_group(ledger, messages_df, GROUP, [TOPIC], lookback_seconds=60)

    assert collect_sorted(rewind_df) == [(TOPIC, 0, 20, 2, 2), (TOPIC, 1, None, 9, 0)]
    expected = [(GROUP, TOPIC, 0, 2), (GROUP, TOPIC, 1, 9), *STORED_ROWS[2:]]
    assert collect_sorted(ledger.read()) == sort_rows(expected)


def test_upsert_deduplicates_rows_from_retried_task(database):
    ledger = SqlLedger(database)

    assert ledger.upsert(make_df(STORED_ROWS * 2, LEDGER_SCHEMA)) == len(STORED_ROWS)
    assert collect_sorted(SqlLedger(database).read()) == sort_rows(STORED_ROWS)


def test_group_filter_is_pushed_down_to_database(database, capsys):
    SqlLedger(database).of_group(GROUP).explain("formatted")

    assert f"EqualTo(groupid,{GROUP})" in capsys.readouterr().out


def test_execute_binds_parameters_and_transaction_rolls_back_on_error(database):
    ledger = SqlLedger.copy_of(make_df(STORED_ROWS, LEDGER_SCHEMA), database)
    delete_sql = 'DELETE FROM offset_manager WHERE "groupid" = ?'

    with pytest.raises(InterruptedError), database.transaction() as transaction:
        assert transaction.execute(delete_sql, [GROUP.upper()]) == 1
        raise InterruptedError

    assert database.execute(delete_sql, ["x' OR '1' = '1"]) == 1
    assert ledger.read().count() == len(STORED_ROWS) - 1


@pytest.mark.parametrize("group", [*SIMILAR_GROUP_IDS[1:], "?"])
def test_select_binds_parameters_in_order(database, group):
    stored_rows = [*STORED_ROWS, ("?", TOPIC, 0, 99)]
    ledger = SqlLedger.copy_of(make_df(stored_rows, LEDGER_SCHEMA), database)
    sql = 'SELECT * FROM offset_manager WHERE "groupid" = ? AND "untilOffset" > ? ORDER BY 1'

    assert collect_sorted(database.select(sql, [group, 5])) == [
        row for row in stored_rows if row[0] == group
    ]
    assert collect_sorted(ledger.read()) == sort_rows(stored_rows)


def test_select_supports_unparameterized_queries_and_mixed_column_types(database):
    SqlLedger.copy_of(make_df(STORED_ROWS, LEDGER_SCHEMA), database)
    sql = (
        """SELECT COUNT(*) AS "n", '?' AS "mark", 1.5 AS "share" FROM offset_manager"""
    )

    result_df = database.select(sql)

    assert (result_df.columns, collect_sorted(result_df)) == (
        ["n", "mark", "share"],
        [(7, "?", 1.5)],
    )
    with pytest.raises(ValueError, match="returns no rows"):
        database.select("DELETE FROM offset_manager")


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="not a plain table name"):
        SqlLedger(database, "offsets; DROP TABLE users")


def test_connection_uses_session_config_and_repr_hides_password(spark, database):
    settings = {
        f"{SETTINGS_PREFIX}url": database.url,
        f"{SETTINGS_PREFIX}password": "made-up",
    }
    assert Database.configured(spark) is None

    with scoped_settings(spark, settings):
        configured_db = Database.configured(spark)

    assert (configured_db.url, configured_db.options) == (
        database.url,
        {"password": "made-up"},
    )
    assert "made-up" not in repr(configured_db)
