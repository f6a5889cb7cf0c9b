"""Tests that packing places every token once, without gaps, in a near-minimal number of sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signtally.llm.packing import assemble_sequences, chunk_documents, pack_sequences
from signtally.llm.packing_plan import (
    GROUPS,
    optimise_configurations,
    plan_packing,
    round_up_in_groups,
)
from signtally.llm.queries import best_fit_packing, packing_layout
from tests.llm.corpora import Doc, documents, edge_case_docs, sample_rows
from tests.llm.test_bpe import by_merges
from tests.support import make_df, sort_rows, collect_sorted, sample_dir


def count_sequences(placements: Iterable[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences, asserting (sequence, offset, length) placements are contiguous and fit."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def planned_placements(
    counts: dict[int, int], capacity: int, *options
) -> list[tuple[int, int, int]]:
    return [
        (p.first_sequence + sequence, p.first_offset + slot * p.length, p.length)
        for p in plan_packing(counts, capacity, *options)
        for sequence, slot in (divmod(n, p.per_sequence) for n in range(p.n_pieces))
    ]


def assert_packs(result, docs: list[Doc]) -> int:
    expected_chunks = []
    for doc_id, text in docs:
        ids = [*by_merges()[1].encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            chunk = np.array(ids[max(0, end - 1024) : end], "<u4")
            expected_chunks.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), zlib.crc32(chunk))
            )
    rows = collect_sorted(result)
    assert (
        result.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert [row[:5] for row in rows] == sort_rows(expected_chunks)
    return count_sequences(((*row[5:], row[3]) for row in rows), 1024)


@settings(deadline=None, database=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60)), st.integers(1, 20))
def test_plan_places_every_chunk_exactly_once(counts, n_groups):
    placements = planned_placements(counts, 40, n_groups)

    count_sequences(placements, 40)
    assert Counter(length for *_, length in placements) == counts


def test_groups_have_equal_size_and_round_up_to_max_length():
    groups = round_up_in_groups({9: 1, 8: 3, 5: 1, 4: 4}, groups=3)

    assert groups == {9: {9: 1, 8: 2}, 8: {8: 1, 5: 1, 4: 1}, 4: {4: 3}}


def test_optimised_configurations_reach_optimum_missed_by_best_fit():
    counts = {51: 60, 27: 60, 26: 60, 23: 120}

    assert sum(usage for _, usage in optimise_configurations(counts, 100)) == 90
    assert count_sequences(planned_placements(counts, 100, 5), 100) == 90
    assert count_sequences(planned_placements(counts, 100, 5, 1.0), 100) == 110


def test_large_corpus_plan_is_compact_with_at_most_one_group_of_rounding_overhead():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**8, 2 * 10**8) for length in range(1, 512)}
    # Each chunk pairs with another to fill a sequence exactly, so the optimum is known.
    optimum = sum(counts.values())
    counts |= {1024 - length: n for length, n in counts.items()}

    plan = plan_packing(counts, 1024)

    n_sequences = max(p.first_sequence + p.n_pieces // p.per_sequence for p in plan)
    assert len(plan) < 10_000
    assert n_sequences <= optimum + sum(counts.values()) / GROUPS


def test_substitution_recovers_capacity_lost_to_coarse_rounding():
    counts = {length: 20_000 // (length + 100) for length in range(1, 1024)}

    n_sequences = count_sequences(planned_placements(counts, 1024, 32), 1024)

    assert n_sequences * 1024 < 1.002 * sum(length * n for length, n in counts.items())


def test_packs_sample_within_one_percent_of_lower_bound(spark):
    result = best_fit_packing(spark, sample_dir("sf0.01"))

    n_sequences = assert_packs(
        result, sample_rows("documents", "doc_id", "text", scale="sf0.01")
    )

    assert n_sequences * 1024 < 1.01 * sum(
        length for (length,) in collect_sorted(result.select("length"))
    )


@pytest.mark.parametrize(
    "docs",
    [[*edge_case_docs(), *((n, " a" * n) for n in (1023, 1024, 2047))], []],
    ids=["odd", "empty"],
)
def test_packs_edge_case_documents(docs):
    assert_packs(packing_layout(documents(docs)), docs)


def test_assembles_sequences_from_chunks():
    chunks_df = chunk_documents(
        documents([(0, " a b c d e"), (1, " f")]), by_merges()[0], 4, end_id=0
    )

    sequences = collect_sorted(
        assemble_sequences(pack_sequences(chunks_df, 4)).select("ids")
    )

    texts = {
        by_merges()[1].decode(np.frombuffer(ids, "<u4").tolist())
        for (ids,) in sequences
    }
    assert texts in ({" c d e!", " a b f!"}, {" c d e!", " f! a b"})


def test_layout_is_independent_of_partitioning_and_stale_columns():
    chunks_df = make_df(
        [(n, n % 3 + 2, -1) for n in range(300)], "id bigint, length bigint, offset int"
    )

    assert collect_sorted(
        pack_sequences(chunks_df.repartition(5), 10)
    ) == collect_sorted(pack_sequences(chunks_df.drop("offset"), 10))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_sequences(make_df([(length,)], "length bigint"), 10)
