"""Tests for rerunning batch jobs against their existing output tables."""

from __future__ import annotations

import pytest

from signtally.functions.times import DAY_SECONDS
from signtally.jobs.upkeep import merge_pending, update_daily_table, update_quarantine
from signtally.operators.registrations import registrations
from signtally.schemas import LEDGER_SCHEMA
from signtally.settings import GROUP, TOPIC
from signtally.sources.inputs import read_table
from signtally.sources.ledger import FolderLedger
from tests.support import time_at, make_df, message, messages, collect_sorted


class ReadOnlyLedger(FolderLedger):
    def upsert(self, df) -> None:
        raise PermissionError


def test_quarantine_deduplicates_messages_and_retains_expired_ones(tmp_path):
    update_quarantine(messages(message(0, None), message(1, "broken")), str(tmp_path))

    quarantine_df = update_quarantine(
        messages(message(1, "broken"), message(2, "")), str(tmp_path)
    )

    assert collect_sorted(quarantine_df.select("msg_offset", "reason")) == [
        (0, "null_value"),
        (1, "too_few_fields"),
        (2, "empty"),
    ]


def test_daily_table_overwrites_only_days_present_in_input(tmp_path):
    def run_update(*days: int):
        records = (
            message(offset, second=day * DAY_SECONDS) for offset, day in enumerate(days)
        )
        return update_daily_table(registrations(messages(*records)), str(tmp_path))

    run_update(0, 0, 1)

    assert collect_sorted(run_update(1, 1, 1, 2)) == [
        (time_at(day * DAY_SECONDS).date(), "PC", n, total)
        for day, n, total in [(0, 2, 2), (1, 3, 5), (2, 1, 6)]
    ]


def test_merge_retry_after_failed_ledger_write_does_not_double_count(spark, tmp_path):
    def run_merge(ledger, message_count: int) -> list[tuple]:
        messages_df = messages(*map(message, range(message_count)))
        merged_df = merge_pending(
            ledger, messages_df, GROUP, [TOPIC], f"{tmp_path}/counts"
        )
        return collect_sorted(merged_df.select("n_before", "n").distinct())

    ledger = FolderLedger.copy_of(
        make_df([(GROUP, TOPIC, 0, 1)], LEDGER_SCHEMA), f"{tmp_path}/ledger"
    )
    with pytest.raises(PermissionError):
        run_merge(ReadOnlyLedger(spark, f"{tmp_path}/ledger"), 3)

    assert run_merge(ledger, 3) == [(3, 3)]
    assert collect_sorted(ledger.read()) == [(GROUP, TOPIC, 0, 3)]
    assert run_merge(ledger, 4) == [(3, 4)]
