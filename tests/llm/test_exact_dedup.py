"""Tests for exact deduplication, covering parity with the reference SQL and hash collisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from signtally.llm.exact_dedup import (
    NUM_SALTS,
    MAX_HOT_DIGESTS,
    find_duplicate_groups,
    get_task_salt,
)
from signtally.llm.queries import DUPLICATE_GROUPS_SQL, exact_dedup
from signtally.llm.rows import filter_kept_rows
from tests.llm.corpora import documents, edge_case_docs, query_duckdb
from tests.support import collect_sorted, sample_dir


def test_sample_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")

    result = exact_dedup(spark, data_dir)

    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert collect_sorted(result) == query_duckdb(
        data_dir, "documents", DUPLICATE_GROUPS_SQL
    )


@pytest.mark.parametrize("docs", [edge_case_docs(), []], ids=["odd", "empty"])
def test_edge_cases_match_reference_sql(spark, tmp_path, docs):
    documents(docs).write.parquet(f"{tmp_path}/documents.parquet")

    result = exact_dedup(spark, str(tmp_path))

    assert collect_sorted(result) == query_duckdb(
        tmp_path, "documents", DUPLICATE_GROUPS_SQL
    )


@pytest.mark.parametrize("salts", [1, 2, 64])
def test_groups_by_content_when_all_digests_collide(salts):
    docs = [(n, ["ab", "a b", "ba", "a\xa0b"][n % 4]) for n in range(120)]

    groups_df = find_duplicate_groups(
        documents(docs), salts, digest=lambda content: "same"
    )

    expected_groups = [(1, 60), (1, 60), (2, 30), (3, 30)]
    expected = [(n, *expected_groups[n % 4], n in (1, 2, 3)) for n in range(120)]
    assert collect_sorted(groups_df.drop("key", "digest")) == expected


@pytest.mark.parametrize(
    "max_heavy", [1, 3, 1000], ids=["none heavy", "one heavy", "all heavy"]
)
def test_hot_digest_handling_preserves_groups_despite_collisions(max_heavy):
    texts = ["x" * 900, "y" * 900, "ab", "ba", ""]
    docs_df = documents((n, texts[n % 5]) for n in range(100))

    groups_df = find_duplicate_groups(
        docs_df, digest=lambda content: str(len(content)), max_heavy=max_heavy
    )

    assert collect_sorted(groups_df.drop("key", "digest")) == [
        (n, n % 5, 20, n < 5) for n in range(100)
    ]


@pytest.mark.parametrize(
    ("n_tasks", "most"), [(NUM_SALTS, 1), (800_000, MAX_HOT_DIGESTS)]
)
def test_tasks_per_salt_are_bounded_regardless_of_corpus_size(spark, n_tasks, most):
    task_counts_df = spark.range(n_tasks).groupBy(get_task_salt(F.col("id"))).count()

    assert collect_sorted(task_counts_df.agg(F.max("count"))) == [(most,)]
    assert task_counts_df.count() <= n_tasks / MAX_HOT_DIGESTS + NUM_SALTS


def test_keeps_one_row_per_duplicate_group_and_preserves_columns():
    docs_df = documents(
        [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (2, "b")]
    )

    deduplicated_df = filter_kept_rows(docs_df, find_duplicate_groups(docs_df))

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
    ]
