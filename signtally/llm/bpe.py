"""Byte-level BPE encoding and decoding, with merges applied in bulk across the corpus.

Instead of encoding words one by one, each task takes the distinct words of a large corpus shard and
builds an inverted index from token pair to positions. Each merge is then applied once, in rank
order, at all its positions, and only the adjacent pairs are reindexed. Shards are independent, so
no text is shuffled and a failed task can simply be retried.

Token ids are packed as little-endian unsigned 32-bit integers in one binary value per document, the
layout that training data loaders memory-map.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.llm.batches import (
    Batches,
    split_bytes,
    flatten_bytes,
    sizes_to_offsets,
    chunk_ranges,
    find_run_boundaries,
    split_batches,
)
from signtally.llm.rows import doc_id, clean_text
from signtally.llm.shipping import broadcast_model
from signtally.llm.vocabulary import Vocabulary

WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"
_SHARD_BYTES = 32 << 20
_REPLAY_BYTES = 3 << 20
_WORKING_BYTES = 1 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id`` and the packed token ``ids``.

    Null or empty text yields no tokens, and special token strings are encoded as ordinary text.
    Overlapping merge candidates are resolved leftmost first. Null document ids and duplicate rows
    are preserved, other columns are ignored, and empty input yields no rows.
    """
    return _apply_arrow_steps(
        docs.select(doc_id(), clean_text()), vocabulary, _ENCODED_SCHEMA, _pack_ids
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    df = encoded.select(doc_id(), F.coalesce("ids", F.lit(b"")).alias("ids"))
    return _apply_arrow_steps(df, vocabulary, _DECODED_SCHEMA, _decode_batches)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode ``docs``, using one Python worker per task instead of two."""
    return _apply_arrow_steps(
        docs.select(doc_id(), clean_text()),
        vocabulary,
        _DECODED_SCHEMA,
        _pack_ids,
        _decode_batches,
    )


def encode_batches(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encode the ``text`` column within a task, yielding (batch slice, token ids, row offsets)."""
    for shard in split_batches(batches, "text", _SHARD_BYTES):
        data, text_offsets = flatten_bytes(shard["text"])
        split_points = _find_safe_split_points(data, text_offsets)
        chunks = split_bytes(data, split_points).dictionary_encode()
        row_chunk_offsets = split_points.searchsorted(text_offsets)
        del split_points
        chunk_token_ids = _encode_chunks(chunks.dictionary, vocabulary)
        for start, end in chunk_ranges(np.diff(text_offsets), _WORKING_BYTES):
            offsets = row_chunk_offsets[start : end + 1]
            ids = _gather_and_concat(
                chunk_token_ids,
                chunks.indices[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
            flat_ids = ids.values.to_numpy().astype(ID_TYPE)
            yield shard.slice(start, end - start), flat_ids, ids.offsets.to_numpy()


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.LargeListArray:
    """Apply the BPE merges and return each word's token ids. Words must be non-empty."""
    data, offsets = flatten_bytes(words)
    # Each word is a doubly linked list of tokens whose ends point to an empty sentinel slot.
    sentinel = len(data)
    no_token = len(vocabulary.tokens)
    tokens = np.append(vocabulary.byte_ids[data], np.int32(no_token))
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos = prev_pos + 2
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = next_pos[sentinel] = sentinel

    index = _PairIndex()
    for start in range(0, sentinel, _WORKING_BYTES):
        positions = np.arange(
            start, min(start + _WORKING_BYTES, sentinel), dtype=np.int32
        )
        index.add(
            positions,
            vocabulary.rank_of(tokens[positions], tokens[next_pos[positions]]),
        )
    for rank, positions in index.drain():
        left, right, merged = vocabulary.merges[rank]
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping_pairs(np.sort(positions), next_pos)
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = merged, no_token
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        predecessors = prev_pos[positions]
        to_reindex = np.concatenate(
            [positions, predecessors[tokens[predecessors] != merged]]
        )
        index.add(
            to_reindex,
            vocabulary.rank_of(tokens[to_reindex], tokens[next_pos[to_reindex]]),
        )

    remaining = np.flatnonzero(tokens != no_token)
    return pa.LargeListArray.from_arrays(
        remaining.searchsorted(offsets), tokens[remaining]
    )


def _apply_arrow_steps(
    df: DataFrame, vocabulary: Vocabulary, schema: str, *steps: Callable
) -> DataFrame:
    load_vocabulary = broadcast_model(df.sparkSession, vocabulary)

    def run_steps(batches: Batches) -> Batches:
        local_vocabulary = load_vocabulary()
        for step in steps:
            batches = step(batches, local_vocabulary)
        return batches

    return df.mapInArrow(run_steps, schema)


def _pack_ids(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch, ids, offsets in encode_batches(batches, vocabulary):
        packed = split_bytes(ids, offsets).cast(pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})


def _decode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in split_batches(batches, "ids", _WORKING_BYTES):
        packed, offsets = flatten_bytes(batch["ids"])
        data, token_offsets = flatten_bytes(
            vocabulary.tokens.take(packed.view(ID_TYPE))
        )
        decoded = split_bytes(data, token_offsets[offsets // ID_TYPE.itemsize])
        yield batch.append_column("decoded", decoded.cast(pa.binary()))


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Entries go stale as tokens merge."""

    def __init__(self) -> None:
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks >= 0)
        if not len(mergeable):
            return
        entries = np.sort(
            ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        )
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        boundaries = find_run_boundaries(ranks).tolist()
        for rank, start, end in zip(
            ranks[boundaries[:-1]].tolist(), boundaries, boundaries[1:]
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._ranks, rank)
            self._postings[rank].append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            yield rank, np.concatenate(self._postings.pop(rank), dtype=np.intp)


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other pair in each run of identical tokens, since adjacent pairs overlap."""
    indices = np.arange(len(positions))
    is_run_start = np.concatenate([[True], next_pos[positions[:-1]] != positions[1:]])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where a ``WORD_PATTERN`` match must start, without running the regex.

    These are the start of each text and any space adjacent to a visible ASCII character. The regex
    then only needs to run on the distinct chunks between them.
    """
    is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-2] = is_visible[:-2] | is_visible[2:]
    is_split_point[:-1] &= data == ord(" ")
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


def _encode_chunks(chunks: pa.Array, vocabulary: Vocabulary) -> pa.LargeListArray:
    if not len(chunks):
        return pa.array([], pa.large_list(pa.int32()))
    find_words = regex.compile(WORD_PATTERN).findall
    chunk_words = pa.concat_arrays(
        pa.array(
            map(find_words, part.to_numpy(False)), pa.large_list(pa.large_string())
        )
        for part in _parts(chunks.cast(pa.large_string()), _WORKING_BYTES)
    )
    words = chunk_words.values.dictionary_encode()
    word_token_ids = pa.concat_arrays(
        apply_merges(part, vocabulary)
        for part in _parts(words.dictionary, _REPLAY_BYTES)
    )
    return _gather_and_concat(
        word_token_ids, words.indices, chunk_words.offsets.to_numpy()
    )


def _parts(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    for start, end in chunk_ranges(pc.binary_length(values).to_numpy(), max_bytes):
        yield values[start:end]


def _gather_and_concat(
    lists: pa.LargeListArray, indices: pa.Array, group_offsets: np.ndarray
) -> pa.Array:
    """Gather ``lists`` at ``indices`` and concatenate each group delimited by ``group_offsets``."""
    indices = indices.to_numpy()
    offsets = lists.offsets.to_numpy()
    starts = offsets[indices]
    sizes = offsets[1:][indices] - starts
    output_offsets = sizes_to_offsets(sizes)
    source_indices = np.repeat(starts - output_offsets[:-1], sizes) + np.arange(
        output_offsets[-1]
    )
    return pa.LargeListArray.from_arrays(
        output_offsets[group_offsets], lists.values.to_numpy()[source_indices]
    )
