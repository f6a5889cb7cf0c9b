"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from signtally.llm import jaccard_join as jaccard
from signtally.llm.components import connected_components
from signtally.llm.jaccard_join import ChosenPathConfig, cluster_near_duplicates
from signtally.llm.queries import jaccard_join
from tests.llm.corpora import Doc, documents, edge_case_docs, random_text, sample_rows
from tests.support import make_df, sort_rows, collect_sorted, sample_dir


def brute_force_clusters(docs: list[Doc]) -> list[tuple]:
    """Compare all pairs and return each document's id, cluster id and near-duplicate count."""
    words = [(text or "").lower().split() for _, text in docs]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(bool(w), len(w) - 4))} for w in words
    ]
    clusters = [{row} for row in range(len(docs))]
    degrees = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for row in (merged := clusters[a] | clusters[b]):
                clusters[row] = merged
    member_ids = [{docs[row][0] for row in members} - {None} for members in clusters]
    return sort_rows(
        (doc[0], min(ids, default=None), n)
        for doc, ids, n in zip(docs, member_ids, degrees)
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def assert_matches_all_pairs(
    docs: list[Doc], paths: ChosenPathConfig = ChosenPathConfig()
) -> list[tuple]:
    rows = collect_sorted(cluster_near_duplicates(documents(docs), paths).drop("key"))
    assert [row[:3] for row in rows] == brute_force_clusters(docs)
    return rows


def test_sample_matches_brute_force(spark):
    expected = brute_force_clusters(sample_rows("documents", "doc_id", "text"))

    assert any(n_links for *_, n_links in expected)
    assert collect_sorted(jaccard_join(spark, sample_dir("sf0.001"))) == expected


def test_edge_cases_match_brute_force_and_keep_one_row_per_cluster():
    rows = assert_matches_all_pairs(
        [*edge_case_docs(), (20, "Two words"), (21, "two\nWORDS ")]
    )

    assert [row[:3] for row in rows if not row[3]] == [
        (None, 3, 2),
        (3, 3, 2),
        (21, 20, 1),
    ]


def test_empty_input_produces_no_clusters():
    assert_matches_all_pairs([])


def test_matches_pairs_at_threshold_but_not_below():
    texts = [random_text(seed, 104).split() for seed in range(150)]
    docs = [(n, " ".join(words)) for n, words in enumerate(texts)]
    docs += [(1000 + n, " ".join(words[: 84 - n % 2])) for n, words in enumerate(texts)]

    rows = assert_matches_all_pairs(docs)

    assert sum(n_links for _, _, n_links, _ in rows) == 150


def test_finds_all_matches_when_groups_exceed_bucket_size():
    rng = random.Random(0)
    base_text = random_text(1, 150)
    passage = random_text(2, 60)
    near_duplicates = [
        apply_random_edits(base_text, rng.randrange(4), rng) for _ in range(150)
    ]
    partial_overlaps = [f"{passage} {random_text(100 + n, 40)}" for n in range(100)]
    revisions = [
        " ".join(random_text(3, 400).split()[i : i + 104]) for i in range(0, 290, 10)
    ]
    docs = list(enumerate(near_duplicates + partial_overlaps + revisions))

    assert_matches_all_pairs(docs, ChosenPathConfig(bucket_size=16, max_depth=4))


def test_long_revision_chain_avoids_all_pairs_comparison(monkeypatch):
    def tiles_spy(*args, original_tiles=jaccard._tiles):
        row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    row_counts = []
    words = random_text(3, 4100).split()
    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    docs = [(n, " ".join(words[10 * n : 10 * n + 104])) for n in range(400)]

    assert_matches_all_pairs(docs, ChosenPathConfig(bucket_size=4, max_depth=3))
    # The cluster spans 100 blocks, so a full self-join would need 100 rows per shingle set.
    assert row_counts[-1] < 20 * len(docs)


def test_run_count_is_minimum_needed_for_target_recall():
    low_recall = ChosenPathConfig(recall=0.9)
    high_recall = ChosenPathConfig(recall=0.9999)

    assert low_recall.runs < high_recall.runs
    assert (
        high_recall.recall_of(high_recall.runs - 1)
        < 0.9999
        <= high_recall.recall_of(high_recall.runs)
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)


def test_connected_components_maps_long_chains_to_minimum_node():
    nodes = random.Random(1).sample(range(300), 300)
    chains = nodes[:200], nodes[200:]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]

    components_df = connected_components(make_df(edges, "node bigint, parent bigint"))

    assert collect_sorted(components_df) == sorted(
        (n, min(chain)) for chain in chains for n in sorted(chain)[1:]
    )
