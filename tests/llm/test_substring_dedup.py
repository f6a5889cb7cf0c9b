"""Tests for two-stage suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signtally.llm.queries import suffix_array_dedup
from signtally.llm.substring_dedup import remove_duplicate_substrings
from signtally.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tests.llm.corpora import Doc, documents, edge_case_docs, random_text, sample_rows
from tests.support import sort_rows, collect_sorted, sample_dir


def brute_force_dedup(docs: list[Doc], window: int) -> list[tuple]:
    """Return each document's ID, byte length, removed span starts and ends, and retained bytes."""
    texts = [(text or "").encode() for _, text in docs]
    ngrams_by_doc = [
        [text[pos : pos + window] for pos in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = []
    for (doc_id, _), text, ngrams in zip(docs, texts, ngrams_by_doc):
        keep_mask = bytearray(b"\1" * len(text))
        for pos, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                keep_mask[pos : pos + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        starts = [start for start, _ in spans]
        ends = [end for _, end in spans]
        rows.append((doc_id, len(text), starts, ends, bytes(compress(text, keep_mask))))
    return sort_rows(rows)


def run_dedup(docs: list[Doc], *args: int) -> list[tuple]:
    result = remove_duplicate_substrings(documents(docs), *args)
    return collect_sorted(
        result.select("doc_id", "n_bytes", "spans.start", "spans.end", "kept")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1).map(bytes),
    st.integers(1, 12),
)
def test_suffix_array_and_lcp_match_naive_sort(data, depth):
    text = np.frombuffer(data, np.uint8)

    order = suffix_array(text, depth)

    prefixes = [(data + bytes(depth))[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert adjacent_common_prefixes(text, order, depth).tolist() == expected_lcp


def test_sample_matches_brute_force(spark):
    docs = sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(starts),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, starts, _, retained in brute_force_dedup(docs, 400)
    ]

    assert any(row[2] for row in expected)
    assert collect_sorted(suffix_array_dedup(spark, sample_dir("sf0.001"))) == expected


@pytest.mark.parametrize("docs", [edge_case_docs(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(docs):
    assert run_dedup(docs) == brute_force_dedup(docs, 400)


def test_duplicates_must_span_a_full_window_within_document_boundaries():
    passage, other_text, long_text = (
        random_text(seed, 15_000).replace("é", "x") for seed in (5, 6, 7)
    )
    docs = [
        (0, f"<{passage[:400]}>"),
        (1, f"[{passage[:400]}]{other_text[:399]}!"),
        (2, f"({other_text[:399]})"),
        (3, other_text[500:700]),
        (4, other_text[700:900]),
        (5, other_text[500:900]),
        (6, f"{long_text}|{long_text[65_300:65_900]}"),
        (7, f"{other_text[2000:2500]}<{'tick ' * 81}>{other_text[3000:3500]}"),
    ]

    result = run_dedup(docs)

    assert [len(starts) for _, _, starts, _, _ in result] == [1, 1, 0, 0, 0, 0, 2, 1]
    assert result == brute_force_dedup(docs, 400)


@pytest.mark.parametrize(
    ("window", "max_anchor_load"), [(1, 10**6), (17, 10**6), (21, 60)]
)
def test_dense_duplicates_match_brute_force_even_when_skewed_anchors_are_split(
    window, max_anchor_load
):
    rng = random.Random(window)
    docs = [(n, "".join(rng.choices("aaab", k=rng.randrange(200)))) for n in range(60)]

    assert run_dedup(docs, window, max_anchor_load) == brute_force_dedup(docs, window)
