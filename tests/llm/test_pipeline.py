"""End-to-end tests for the corpus pipeline. The texts and email address are synthetic."""

from __future__ import annotations

import subprocess
import sys

import pytest

import corpus_pipeline
from signtally.llm.language_id import fit_language_profiles
from signtally.llm.shipping import broadcast_model
from tests.llm.corpora import documents, edge_case_docs, random_text
from tests.llm.test_bpe import by_merges
from tests.llm.test_packing import assert_packs
from tests.support import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    """Run the pipeline, validate schemas and packing, and return each intermediate stage's rows."""

    def run_pipeline(docs: list[tuple]) -> list[list[tuple]]:
        docs_df = documents(docs)
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
        stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
        stage_dfs = [
            spark.read.parquet(f"{tmp_path}/stages/{name}") for name in stage_names
        ]
        assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
        assert_packs(packed_df, collect_sorted(stage_dfs[-1].select("doc_id", "text")))
        return [
            collect_sorted(df.select("doc_id", "text", "n_chars")) for df in stage_dfs
        ]

    return run_pipeline


def test_pipeline_applies_each_stage_and_preserves_clean_documents(run):
    original = random_text(1, 300)
    clean = random_text(2, 2000)
    email_body = random_text(3, 40)
    texts = [
        original,
        original,
        f"{original} more",
        "12 + 34",
        clean,
        f"{email_body} kim@example.org",
    ]

    stage_outputs = run(list(enumerate(texts)))

    doc_ids_by_stage = [[row[0] for row in rows] for rows in stage_outputs]
    assert doc_ids_by_stage == [[0, 1, 2, 4, 5], [0, 2, 4, 5], [0, 4, 5], [0, 4, 5]]
    expected_texts = [original, clean, f"{email_body} [EMAIL]"]
    assert [row[1:] for row in stage_outputs[-1]] == [
        (text, len(text)) for text in expected_texts
    ]


def test_pipeline_handles_edge_case_documents(run):
    assert [len(rows) for rows in run(edge_case_docs())] == [7, 5, 5, 5]


def test_pipeline_handles_empty_input(run):
    assert run([]) == [[]] * 4


def test_broadcast_models_deserialize_without_signtally_installed(spark, monkeypatch):
    payloads = []
    models = fit_language_profiles(documents(edge_case_docs())), by_merges()[0]
    monkeypatch.setattr(spark.sparkContext, "broadcast", payloads.append)

    broadcast_model(spark, models)

    load_script = "import pickle, sys; sys.modules['signtally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=payloads[0], check=True, timeout=120
    )
