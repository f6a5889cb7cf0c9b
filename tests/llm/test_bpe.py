"""Tests for BPE merge replay, using tiktoken and tokenizers as reference implementations."""

from __future__ import annotations

import base64
import hashlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signtally.llm import bpe
from signtally.llm.queries import RANK_FILE, TOKENIZER_JSON, bpe_round_trip
from signtally.llm.vocabulary import (
    Vocabulary,
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_file,
)
from tests.llm.corpora import documents, edge_case_docs, sample_rows
from tests.support import sort_rows, collect_sorted, sample_dir

FRAGMENTS = [
    *"  ae0'.\n\t\r\x00\x1c\x85\xa0\u3000é長😀٣",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


@cache
def by_ranks(name: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    lines = map(bytes.split, resolve_tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return read_rank_file(resolve_tokenizer_file(name)), reference


@cache
def by_merges() -> tuple[Vocabulary, Tokenizer]:
    reference = Tokenizer.from_file(str(resolve_tokenizer_file(TOKENIZER_JSON)))
    reference.encode_special_tokens = True
    return read_tokenizer_json(resolve_tokenizer_file(TOKENIZER_JSON)), reference


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    batches = bpe.encode_batches(iter([pa.record_batch({"text": texts})]), vocabulary)
    return [
        ids[start:end].tolist()
        for _, ids, offsets in batches
        for start, end in pairwise(offsets)
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def reference_token_bytes(text: str | None) -> bytes:
    return np.array(by_ranks(RANK_FILE)[1].encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, database=None, max_examples=200)
@given(texts=TEXTS)
def test_token_ids_match_tiktoken(name, texts):
    vocabulary, reference = by_ranks(name)

    assert encode_texts(texts, vocabulary) == [
        reference.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_token_ids_match_tokenizers(texts):
    vocabulary, reference = by_merges()

    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(texts, vocabulary) == expected


def test_token_ids_are_independent_of_shard_size(monkeypatch):
    vocabulary, reference = by_ranks(RANK_FILE)
    texts = [text for (text,) in sample_rows("documents", "text")[:12]]
    for name, size in (
        ("_SHARD_BYTES", 9000),
        ("_REPLAY_BYTES", 2000),
        ("_WORKING_BYTES", 700),
    ):
        monkeypatch.setattr(bpe, name, size)

    assert encode_texts(texts, vocabulary) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_sample_documents_round_trip(spark):
    expected = [
        (
            doc_id,
            len(reference_token_bytes(text)) // 4,
            sha256(reference_token_bytes(text)),
            sha256(text.encode()),
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]

    assert collect_sorted(bpe_round_trip(spark, sample_dir("sf0.001"))) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "docs", [edge_case_docs(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_case_documents_round_trip(docs):
    vocabulary, _ = by_ranks(RANK_FILE)

    result = bpe.decode(bpe.encode(documents(docs), vocabulary), vocabulary)

    assert collect_sorted(result) == sort_rows(
        (n, reference_token_bytes(text), (text or "").encode()) for n, text in docs
    )


def test_rejects_unsupported_vocabularies(tmp_path):
    tokens = [*(bytes([value]) for value in range(256)), b"abc"]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))

    with pytest.raises(ValueError, match="no merge"):
        read_rank_file(tmp_path / "ranks")
    with pytest.raises(ValueError, match="no plain byte-level"):
        read_tokenizer_json(resolve_tokenizer_file("word_bpe_49k.json"))
