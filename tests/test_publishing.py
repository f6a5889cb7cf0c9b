"""Tests for the publisher jobs. All log lines, including the corrupted ones, are synthetic."""

from __future__ import annotations

import pytest

from signtally.jobs.publishing import (
    publish_log_folder,
    publish_records,
    publish_uploads,
)
from signtally.plans.logs import UPLOAD_LINES_SQL, republish_lost_lines
from signtally.sources.brokers import FolderBroker
from signtally.sources.inputs import read_table, stream_table
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    delete_last_commit,
    registration_line,
    message,
    sort_rows,
    collect_sorted,
)

RECORD_COLUMNS = ["sender_id", "seq_no", "topic", "msg_key", "msg_value"]


class FailAfterSendBroker(FolderBroker):
    def publish(self, *args) -> None:
        super().publish(*args)
        raise ConnectionError("no acknowledgement")


def test_publish_log_folder_sends_every_line_unchanged(spark, tmp_path):
    lines = [registration_line(), registration_line(), "", ' "broken\t', "長" * 50_000]
    (tmp_path / "log/day 2").mkdir(parents=True)
    (tmp_path / "log/web1.log").write_bytes("\n".join(lines).encode())
    (tmp_path / "log/day 2/web2.log").write_bytes(b"first\r\nsecond\r\n")
    broker = FolderBroker(spark, tmp_path / "topics")

    publish_log_folder(f"{tmp_path}/log", broker, "sign-ups")

    assert collect_sorted(
        broker.read().select("topic", "msg_key", "msg_value")
    ) == sort_rows(("sign-ups", None, line) for line in [*lines, "first", "second"])


def test_uploads_are_published_exactly_once_across_failures_and_restarts(
    spark, tmp_path
):
    def run_publisher(broker_type: type[FolderBroker] = FolderBroker) -> FolderBroker:
        broker = broker_type(spark, tmp_path / "topics")
        publish_uploads(
            stream_table(spark, tmp_path, "log_uploads"), broker, f"{tmp_path}/job"
        )
        return broker

    uploads = awkward.generate_tables()["log_uploads"]
    add_file(tmp_path, "log_uploads", uploads[:50])
    with pytest.raises(Exception, match="no acknowledgement"):
        run_publisher(FailAfterSendBroker)
    run_publisher()
    delete_last_commit(tmp_path / "job")
    add_file(tmp_path, "log_uploads", uploads[30:])

    expected_sql = f"SELECT line_text AS msg_value FROM ({UPLOAD_LINES_SQL})"
    assert_matches_sql(
        run_publisher().read().select("msg_value"), tmp_path, expected_sql
    )


def test_reruns_complete_interrupted_publish_without_duplicates(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "producer_records")
    with pytest.raises(ConnectionError):
        publish_records(
            records_df, FailAfterSendBroker(spark, tmp_path), installments=3
        )
    broker = FolderBroker(spark, tmp_path)
    assert 0 < broker.read().count() < records_df.distinct().count()

    publish_records(records_df, broker, installments=2)
    publish_records(records_df, broker)

    expected_sql = f"SELECT DISTINCT {', '.join(RECORD_COLUMNS)} FROM producer_records"
    assert_matches_sql(broker.read().select(RECORD_COLUMNS), awkward_dir, expected_sql)


def test_each_missing_line_occurrence_is_republished_exactly_once(spark, tmp_path):
    log_lines = ["often"] * 25_001 + ["keyed", "Case", "", "surplus"]
    add_file(
        tmp_path,
        "log_lines",
        [(1, line_no, text) for line_no, text in enumerate(log_lines)],
    )
    existing_messages = [
        message(n, text)
        for n, text in enumerate(["often", "case", None, *["surplus"] * 2])
    ]
    add_file(
        tmp_path, "topic_messages", [*existing_messages, message(9, "keyed", key="7")]
    )

    for _ in range(2):
        republished_df = republish_lost_lines(spark, str(tmp_path), f"{tmp_path}/job")

        counts = collect_sorted(republished_df.groupBy("msg_value").count())
        assert counts == [("", 1), ("Case", 1), ("keyed", 1), ("often", 25_000)]
