"""Tests for vector approximation file (VA-file) search against brute-force all-pairs scoring."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signtally.llm.queries import TOP_INNER_PRODUCTS_SQL, exact_top_k
from signtally.llm.vector_search import ApproximationFile, to_fixed_point, top_k
from tests.llm.corpora import CLASHING_NAMES, query_duckdb
from tests.support import make_df, sort_rows, collect_sorted, sample_dir


def make_vectors_df(rows: list[tuple]):
    df = make_df(rows, "vec_id bigint, vector array<bigint>")
    return df.withColumns(
        {name: F.lit(0) for name in CLASHING_NAMES if name != "vector"}
    )


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sort_rows(hits)


def test_sample_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")

    result = exact_top_k(spark, data_dir)

    assert (
        result.dtypes
        == make_df([], "query_id long, rank int, vec_id long, score long").dtypes
    )
    assert collect_sorted(result) == query_duckdb(
        data_dir, "embeddings", TOP_INNER_PRODUCTS_SQL
    )


@pytest.mark.parametrize(
    "spread", [1, 500, 2**40], ids=["ties", "usual", "beyond 64 bits"]
)
def test_multiple_blocks_and_batches_match_brute_force(spread):
    rng = random.Random(spread)
    rows = [(n, [rng.randint(-spread, spread) for _ in range(6)]) for n in range(400)]
    rows += [(n, rows[0][1]) for n in range(400, 600)] + [
        (600, []),
        (601, [spread] * 9),
    ]
    queries = rows[::20] + rows[-1:]

    result = top_k(
        make_vectors_df(queries), make_vectors_df(rows), 5, block_rows=150, lot_rows=12
    )

    assert collect_sorted(result) == brute_force_top_k(queries, rows, 5)


@pytest.mark.parametrize("extreme", [127, 128, -128, -129, 2**15, 2**31, -(2**63)])
def test_components_at_dtype_boundaries_stay_exact(extreme):
    rows = [(0, [1, 1]), (1, [extreme, extreme]), (2, [0, extreme]), (3, [0, 0])]

    assert collect_sorted(
        top_k(make_vectors_df(rows), make_vectors_df(rows), 3)
    ) == brute_force_top_k(rows, rows, 3)


def test_search_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(0).normal(0, 32, (4000, 64)).astype(np.int64)
    index = ApproximationFile.build(np.arange(4000), vectors)

    hits = index.search(np.full(20, -1), vectors[:20], 5)

    expected_scores = -np.sort(-vectors[:20] @ vectors.T)[:, :5]
    assert [score for *_, score in hits] == expected_scores.ravel().tolist()
    assert index.n_read < 0.02 * 20 * 4000


def test_null_and_non_finite_vectors_are_dropped():
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate([[0.5, -0.001], *invalid_vectors]))

    valid_df = to_fixed_point(make_df(rows, "vec_id bigint, embedding array<float>"))

    assert collect_sorted(valid_df) == [(0, [128, -1])]


def test_top_k_handles_nulls_duplicates_few_candidates_and_empty_inputs():
    df = make_vectors_df(
        [(0, [1]), (0, [1]), (None, [9]), (1, [2]), (1, [2]), (2, None)]
    )

    assert collect_sorted(top_k(df.filter("vec_id = 0"), df, 5)) == [
        (0, 1, 1, 2),
        (0, 2, 1, 2),
    ]
    assert (
        collect_sorted(top_k(df, make_vectors_df([]), 5))
        == collect_sorted(top_k(make_vectors_df([]), df, 5))
        == []
    )
