"""End-to-end CLI tests using local directories. All log lines are synthetic."""

from __future__ import annotations

import shlex
from collections.abc import Callable

import pytest

from signtally.cli import main
from signtally.plans.catalog import QUERIES
from signtally.settings import GROUP, TOPIC
from signtally.sources.brokers import FolderBroker
from signtally.streaming.outputs import registration_table
from tests.support import add_file, time_at, registration_line, message, collect_sorted

BROKER_ARGS = "--broker-folder {work}/topics"
LEDGER_ARGS = "--ledger-folder {work}/ledger"


@pytest.fixture
def run(tmp_path, capsys) -> Callable[[str], str]:
    """Run a command with ``{work}`` set to ``tmp_path`` and return stdout with spaces removed."""

    def run_command(command: str) -> str:
        main([arg.format(work=tmp_path) for arg in shlex.split(command)])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_logs_are_published_and_only_new_messages_are_counted(run, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log/web1.log").write_text(
        f"{registration_line('1')}\n{registration_line('2')}\n{registration_line('2')}\nbroken\n"
    )

    for run_count in (1, 2):
        run(f"publish {{work}}/log {BROKER_ARGS}")
        output = run(f"count {{work}}/job {BROKER_ARGS} {LEDGER_ARGS} --once")

        assert f"\n|PC|{run_count}|\n|APP|{2 * run_count}|\n" in output


def test_lost_only_skips_already_published_lines(spark, run, tmp_path):
    (tmp_path / "log").mkdir()
    for name in ("first", "second"):
        (tmp_path / f"log/{name}.log").write_text(name)
        run(f"publish {{work}}/log {BROKER_ARGS} --lost-only")

    messages_df = FolderBroker(spark, tmp_path / "topics").read([TOPIC])
    assert collect_sorted(messages_df.select("msg_value")) == [("first",), ("second",)]


def test_uploads_and_records_are_published_to_same_broker(spark, run, tmp_path):
    uploads_dir = add_file(
        tmp_path, "log_uploads", [(1, "a.log", time_at(0), "first\r\nsecond")] * 2
    )
    records_dir = add_file(
        tmp_path, "producer_records", [(1, 1, TOPIC, None, "7", "third")] * 2
    )

    run(f"publish-uploads {uploads_dir} {{work}}/job {BROKER_ARGS} --once")
    run(f"publish-records {records_dir} {BROKER_ARGS}")

    messages_df = FolderBroker(spark, tmp_path / "topics").read([TOPIC])
    assert collect_sorted(messages_df.select("msg_value")) == [
        ("first",),
        ("second",),
        ("third",),
    ]


def test_landed_registrations_are_compacted(spark, run, tmp_path):
    for offset in range(2):
        source_dir = add_file(tmp_path, "topic_messages", [message(offset)])
        run(f"land {{work}}/job --messages {source_dir} --once")

    obsolete_paths = run("compact {work}/job").splitlines()

    landed_df = registration_table(spark, f"{tmp_path}/job").read()
    assert (landed_df.count(), len(landed_df.inputFiles()), len(obsolete_paths)) == (
        2,
        1,
        2,
    )


def test_consumer_group_rewind_lag_and_repair(run, tmp_path):
    full_dir = add_file(
        tmp_path / "full", "topic_messages", [message(3), message(4, second=7200)]
    )
    truncated_dir = add_file(
        tmp_path / "later", "topic_messages", [message(9, second=None)]
    )

    assert f"|{TOPIC}|0|NULL|4|1|" in run(
        f"rewind --hours 1.5 --messages {full_dir} {LEDGER_ARGS}"
    )
    assert f"|{GROUP}|{TOPIC}|0|10|1|NULL|" in run(
        f"lag --messages {truncated_dir} {LEDGER_ARGS}"
    )
    assert f"|{GROUP}|{TOPIC}|0|4|expired|9|" in run(
        f"repair --messages {truncated_dir} {LEDGER_ARGS}"
    )


def test_named_query_accepts_parameters_and_writes_output(spark, run, tmp_path):
    add_file(
        tmp_path, "producer_records", [(1, n, TOPIC, None, None, "") for n in range(3)]
    )

    run(
        "run round_robin_assign {work} --set targets=[8,9] --set start=0 --output {work}/result"
    )

    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, 0, 8),
        (1, 1, 9),
        (1, 2, 8),
    ]


def test_list_prints_all_queries_with_descriptions(run):
    lines = run("list").splitlines()

    assert [signature.split("(")[0] for signature in lines[::2]] == list(QUERIES)
    assert all(description.endswith(".") for description in lines[1::2])


@pytest.mark.parametrize(
    ("command", "advice"),
    [
        (f"count {{work}}/job {BROKER_ARGS} --once", "give --ledger-folder"),
        (
            f"count {{work}}/job {BROKER_ARGS} {LEDGER_ARGS} --adaptive --max-rate 0",
            "needs a --max-rate",
        ),
        (
            f"count {{work}}/job {BROKER_ARGS} {LEDGER_ARGS} --slide-seconds 4",
            "no positive multiple",
        ),
        ("run app_totals {work} --set cap=1", "app_totals has no parameter cap"),
    ],
)
def test_invalid_options_exit_with_usage_error(run, capsys, command, advice):
    with pytest.raises(SystemExit, match="2"):
        run(command)

    assert advice in capsys.readouterr().err
