"""Tests for intermediate data locations and scoped session settings."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from signtally.session import (
    SHARED_FOLDER_SETTING,
    checkpoint_to_shared_folder,
    new_job_folder,
    scoped_settings,
)
from signtally.sources.jdbc import Database


def session_without_shared_folder(master: str) -> Mock:
    mock_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**mock_attrs, **{"sparkContext.master": master})


def test_intermediate_data_is_written_to_configured_shared_folder(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))

    assert checkpoint_to_shared_folder(spark.range(3)).count() == 3

    assert set(shared_folder.glob("*/rdd-*")) > existing_checkpoints
    assert Path(new_job_folder(spark)).parent == shared_folder
    assert new_job_folder(spark) != new_job_folder(spark)


def test_falls_back_to_temp_folder_only_in_local_mode():
    assert Path(
        new_job_folder(session_without_shared_folder("local[2]"))
    ).parent.is_dir()
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_job_folder(session_without_shared_folder("yarn"))


def test_in_process_database_is_rejected_on_cluster():
    with pytest.raises(ValueError, match="all executors can reach"):
        Database.in_process(session_without_shared_folder("yarn"))


def test_scoped_settings_are_reverted_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.signtally.trial": "on"}

    with pytest.raises(InterruptedError), scoped_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise InterruptedError

    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
