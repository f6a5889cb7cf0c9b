"""Remove every passage that occurs more than once in a corpus, using sharded suffix arrays.

A *window* is a fixed-length byte string, and its *anchor* is its minimizer: the minimum hash of its
substrings of a given shorter length. Equal windows have equal anchors, so the corpus can be sharded
by anchor without missing a match:

1. Split texts into *segments*, runs of windows with the same anchor. Store locations, not bytes.
2. Prune segments that have a unique anchor and cannot contain a repeat. Deduplicate the rest by a
   128-bit SHA-256 prefix, keeping one representative (a *variant*) and its occurrence count.
3. Shuffle the variants' bytes by anchor and build a suffix array per shard. A duplicate window
   appears as a long common prefix between adjacent suffixes.
4. Recursively split any skewed anchor, one with too many variants for a shard, with longer anchors.
   This always terminates, because an anchor as long as the window matches only one window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.llm.batches import (
    Batches,
    flatten_bytes,
    sizes_to_offsets,
    chunk_ranges,
    find_run_boundaries,
    split_batches,
    rebatch_by_group,
)
from signtally.llm.hashing import rolling_reduce, mix
from signtally.llm.rows import row_key, clean_text
from signtally.llm.skew import join_totals
from signtally.llm.suffix_array import adjacent_common_prefixes, suffix_array
from signtally.operators.lookup import prefilter_by_keys
from signtally.session import checkpoint_to_shared_folder

WINDOW_BYTES = 400
MAX_ANCHOR_LOAD = 1 << 19

_FIRST_ANCHOR_BYTES = 64
_SHARD_BYTES = 1 << 18
_HASHED_BYTES = 1 << 16
_OUTPUT_BYTES = 1 << 22
_SEGMENT_SCHEMA = "copies bigint, start int, length int, anchor bigint, digest binary, periodic boolean"


def remove_duplicate_substrings(
    docs_df: DataFrame,
    window: int = WINDOW_BYTES,
    max_anchor_load: int = MAX_ANCHOR_LOAD,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal removed
    ``spans`` (start, exclusive end) and the ``kept`` bytes, which may split a character. All
    occurrences are removed, including overlapping ones within a text, and matches never cross
    documents. Null text is treated as empty, and text shorter than the window is unchanged. Ids may
    be null or duplicated; a duplicate row counts as another occurrence. Other columns are ignored,
    and empty input returns no rows.

    ``max_anchor_load`` caps the bytes a task sorts for one anchor; it does not affect the result.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    texts_df = docs_df.select(row_key(), clean_text().cast("binary").alias("data"))
    anchor = min(_FIRST_ANCHOR_BYTES, (window + 1) // 2)
    spans_df = _find_duplicate_spans(
        texts_df.withColumn("copies", F.lit(1)), window, anchor, max_anchor_load
    )
    doc_spans_df = spans_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return texts_df.join(doc_spans_df, "key", "left").mapInArrow(
        _remove_spans_from_batches,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary",
    )


def _find_duplicate_spans(
    texts_df: DataFrame, window: int, anchor: int, max_load: int
) -> DataFrame:
    """Find spans (key, start, end) covering duplicate windows in ``texts_df`` (key, data, copies)."""
    key_type = texts_df.schema["key"].dataType.simpleString()
    segments_df = checkpoint_to_shared_folder(
        texts_df.mapInArrow(
            partial(_find_segments, window=window, anchor=anchor),
            f"key {key_type}, {_SEGMENT_SCHEMA}",
        )
    )
    total_copies = F.sum("copies").alias("copies")
    anchors_df = segments_df.groupBy("anchor").agg(
        total_copies, F.bool_or("periodic").alias("periodic")
    )
    repeated_anchors_df = anchors_df.filter("copies > 1 OR periodic").select("anchor")
    candidates_df = checkpoint_to_shared_folder(
        join_totals(segments_df, repeated_anchors_df, "anchor")
    )

    first_location = F.min(F.struct("key", "start", "length")).alias("place")
    distinct_df = candidates_df.groupBy("anchor", "digest").agg(
        total_copies, first_location
    )
    distinct_df = distinct_df.select("anchor", "digest", "copies", "place.*")
    is_skewed = (F.sum("length") > max_load) & F.lit(anchor < window)
    skew_flags_df = distinct_df.groupBy("anchor").agg(is_skewed.alias("crowded"))
    variants_df = checkpoint_to_shared_folder(
        join_totals(distinct_df, skew_flags_df, "anchor")
    )

    shards_df = _materialise_variants(
        variants_df.filter("not crowded"), texts_df
    ).repartition("anchor")
    spans_df = shards_df.sortWithinPartitions("anchor").mapInArrow(
        partial(_search_shards, window=window), "key binary, start int, end int"
    )
    skewed_df = variants_df.filter("crowded")
    if not skewed_df.isEmpty():
        skewed_texts_df = checkpoint_to_shared_folder(
            _materialise_variants(
                skewed_df, prefilter_by_keys(texts_df, skewed_df.select("key"))
            )
        )
        longer_anchor = window - (window - anchor) // 8
        spans_df = spans_df.unionByName(
            _find_duplicate_spans(
                skewed_texts_df.drop("anchor"), window, longer_anchor, max_load
            )
        )

    occurrences_df = candidates_df.select("key", "digest", F.col("start").alias("base"))
    joined_df = occurrences_df.join(
        spans_df.withColumnRenamed("key", "digest"), "digest"
    )
    return joined_df.selectExpr("key", "base + start AS start", "base + end AS end")


def _materialise_variants(variants_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extract each variant's bytes as a standalone text, keyed by its digest."""
    slice_spec = F.struct("anchor", "digest", "copies", "start", "length")
    slices_df = variants_df.groupBy("key").agg(F.collect_list(slice_spec).alias("cuts"))
    sources_df = (
        texts_df.select("key", "data").join(slices_df, "key").dropDuplicates(["key"])
    )
    return sources_df.mapInArrow(
        _extract_variant_bytes, "key binary, data binary, copies bigint, anchor bigint"
    )


def _extract_variant_bytes(batches: Batches) -> Batches:
    for batch in split_batches(batches, "data", _OUTPUT_BYTES):
        texts = batch["data"].to_pylist()
        anchors, digests, copies, starts, lengths = batch["cuts"].flatten().flatten()
        rows = np.repeat(np.arange(len(texts)), batch["cuts"].value_lengths())
        locations = zip(rows.tolist(), starts.to_pylist(), lengths.to_pylist())
        data = pa.array(
            [texts[row][start : start + size] for row, start, size in locations],
            pa.binary(),
        )
        yield pa.record_batch(
            {"key": digests, "data": data, "copies": copies, "anchor": anchors}
        )


def _find_segments(batches: Batches, window: int, anchor: int) -> Batches:
    for batch in split_batches(batches, "data", _OUTPUT_BYTES):
        segments = list(_iter_segments(batch["data"].to_pylist(), window, anchor))
        if segments:
            rows, starts, lengths, anchors, digests, periodic = map(
                list, zip(*segments)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "copies": batch["copies"].take(rows).cast(pa.int64()),
                    "start": pa.array(starts, pa.int32()),
                    "length": pa.array(lengths, pa.int32()),
                    "anchor": pa.array(anchors, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "periodic": periodic,
                }
            )


def _iter_segments(texts: list[bytes], window: int, anchor: int) -> Iterator[tuple]:
    """Yield (row, start, length, anchor, digest, periodic) segments that cover each window once."""
    hashes_per_window = window - anchor + 1
    chunks = [
        (row, base, text[base : base + _HASHED_BYTES + window - 1])
        for row, text in enumerate(texts)
        for base in range(0, len(text) - window + 1, _HASHED_BYTES)
    ]
    sizes = np.array([len(chunk) for _, _, chunk in chunks])
    for low, high in chunk_ranges(sizes, _HASHED_BYTES):
        buffer = np.frombuffer(
            b"".join(chunk for _, _, chunk in chunks[low:high]), np.uint8
        )
        hashes = rolling_reduce(buffer.astype(np.uint64), anchor, mix).view(np.int64)
        anchors = rolling_reduce(hashes, hashes_per_window, np.minimum)
        for (row, base, chunk), offset in zip(
            chunks[low:high], sizes_to_offsets(sizes[low:high])
        ):
            chunk_anchors = anchors[offset : offset + len(chunk) - window + 1]
            bounds = find_run_boundaries(chunk_anchors).tolist()
            for run_start, run_end, anchor_hash in zip(
                bounds, bounds[1:], chunk_anchors[bounds[:-1]].tolist()
            ):
                # Split long runs, since periodic text can repeat one anchor indefinitely.
                for start in range(run_start, run_end, hashes_per_window):
                    data = chunk[
                        start : min(start + hashes_per_window, run_end) + window - 1
                    ]
                    digest = hashlib.sha256(data).digest()[:16]
                    yield row, base + start, len(
                        data
                    ), anchor_hash, digest, _may_repeat(data, window)


def _may_repeat(segment: bytes, window: int) -> bool:
    """Check whether the bytes shared by all windows recur, which any two equal windows require."""
    last_window = len(segment) - window
    return segment.find(segment[last_window:window], last_window + 1) >= 0


def _search_shards(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_group(batches, "anchor"):
        bounds = find_run_boundaries(batch["anchor"].to_numpy())
        group_bytes = np.diff(flatten_bytes(batch["data"])[1][bounds])
        for low, high in chunk_ranges(group_bytes, _SHARD_BYTES):
            yield _search_shard(
                batch.slice(bounds[low], bounds[high] - bounds[low]), window
            )


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of a shard's variants that are covered by duplicate windows."""
    text, offsets = flatten_bytes(shard["data"])
    byte_to_row = np.repeat(np.arange(shard.num_rows), np.diff(offsets))
    suffixes = suffix_array(text, window)
    starts = suffixes[suffixes + window <= offsets[1:][byte_to_row[suffixes]]]
    is_new_window = adjacent_common_prefixes(text, starts, window) < window
    window_ids = sizes_to_offsets(is_new_window)
    occurrences = np.bincount(
        window_ids, shard["copies"].to_numpy()[byte_to_row[starts]]
    )
    duplicate_starts = np.sort(starts[occurrences[window_ids] > 1])

    # Adding the row index breaks runs of consecutive windows at variant boundaries.
    shifted_starts = duplicate_starts + byte_to_row[duplicate_starts]
    first_starts = duplicate_starts[np.diff(shifted_starts, prepend=-2) != 1]
    last_starts = duplicate_starts[np.diff(shifted_starts, append=-2) != 1]
    rows = byte_to_row[first_starts]
    return pa.record_batch(
        {
            "key": shard["key"].take(rows),
            "start": (first_starts - offsets[rows]).astype(np.int32),
            "end": (last_starts + window - offsets[rows]).astype(np.int32),
        }
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in split_batches(batches, "data", _OUTPUT_BYTES):
        texts = batch["data"].to_pylist()
        spans = [
            _merge_spans(row_spans or []) for row_spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, spans_type),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
