"""Tests for language identification, covering reference n-gram scores and held-out accuracy."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from signtally.llm.language_id import (
    detect_language,
    filter_known_languages,
    fit_language_profiles,
)
from signtally.llm.queries import language_id, read_documents
from tests.llm.corpora import documents, edge_case_docs, random_text, sample_rows
from tests.support import make_df, collect_sorted, sample_dir

LABELLED = [
    (
        "en",
        "The weather is nice, and the children are playing in the garden with their friends.",
    ),
    (
        "de",
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden draußen im Garten.",
    ),
    ("ru", "Погода хорошая, и дети играют в саду со своими друзьями."),
    (None, "zzz zzz"),
    ("xx", None),
]


def ngram_profile(text: str, size: int) -> list[str]:
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.mark.parametrize("slice_bytes", [3, 1000], ids=["long texts", "short texts"])
def test_scores_match_reference_out_of_place_distance(monkeypatch, slice_bytes):
    monkeypatch.setattr("signtally.llm.language_id._SLICE_BYTES", slice_bytes)
    size = 40
    texts = ["THE friends' 2 gardens", "Die Kinder", "дети в саду", "z"]
    reference_profiles = {
        lang: ngram_profile(text, size) for lang, text in LABELLED if lang and text
    }

    def out_of_place_distance(doc_profile: list[str], lang_profile: list[str]) -> int:
        return sum(
            abs(rank - lang_profile.index(g)) if g in lang_profile else size
            for rank, g in enumerate(doc_profile)
        )

    def predict_language(text: str) -> tuple:
        doc_profile = ngram_profile(text, size)
        distance, lang = min(
            (out_of_place_distance(doc_profile, ngrams), lang)
            for lang, ngrams in reference_profiles.items()
        )
        return lang, pytest.approx(1 - distance / (size * len(doc_profile)))

    profiles = fit_language_profiles(
        make_df(LABELLED, "lang string, text string"), size
    )
    predictions_df = detect_language(documents(enumerate(texts)), profiles).select(
        "row.*", "lang_pred", "score"
    )

    assert collect_sorted(predictions_df) == [
        (n, *predict_language(text)) for n, text in enumerate(texts)
    ]
    assert [lang for _, lang, _ in collect_sorted(predictions_df)] == [
        "en",
        "de",
        "ru",
        "de",
    ]


def test_predictions_are_accurate_on_held_out_documents(spark):
    labels = dict(sample_rows("documents", "doc_id", "lang", scale="sf0.01"))

    rows = collect_sorted(language_id(spark, sample_dir("sf0.01")))

    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in sorted(labels)
    ]
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = read_documents(spark, sample_dir("sf0.001"))
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")

    expected = collect_sorted(language_id(spark, sample_dir("sf0.001")))
    assert collect_sorted(language_id(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("docs", "lang", "n_undetermined"),
    [
        (edge_case_docs(), "en", 4),
        (edge_case_docs(), None, len(edge_case_docs())),
        ([], "en", 0),
    ],
    ids=["odd", "unlabelled", "empty"],
)
def test_returns_prediction_for_every_edge_case_row(
    spark, tmp_path, docs, lang, n_undetermined
):
    documents(docs, lang).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_sorted(language_id(spark, str(tmp_path)))

    assert len(rows) == len(docs)
    assert [row[2:] for row in rows if row[2] != "en"] == [
        ("und", 0.0)
    ] * n_undetermined


def test_filters_out_texts_without_letters_or_in_unknown_script():
    profiles = fit_language_profiles(documents([(0, random_text(0, 500))]))
    docs_df = documents(
        [(1, random_text(1, 3)), (2, "12 + 34"), (3, "погода хорошая"), (4, None)], None
    )

    assert collect_sorted(filter_known_languages(docs_df, profiles)) == collect_sorted(
        docs_df.filter("doc_id = 1")
    )


def test_keeps_all_texts_with_letters_when_corpus_is_unlabelled():
    docs_df = documents(
        [(1, random_text(1, 3)), (2, "12 + 34"), (3, "погода хорошая"), (4, None)], None
    )

    filtered_df = filter_known_languages(docs_df, fit_language_profiles(docs_df))

    assert collect_sorted(filtered_df) == collect_sorted(
        docs_df.filter("doc_id IN (1, 3)")
    )
