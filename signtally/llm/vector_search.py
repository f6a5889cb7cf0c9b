"""Exact top-k search by inner product with vector-approximation files (Weber et al., 1998).

Vectors are hash-partitioned into blocks of bounded size. Each block quantises every dimension into
equal-frequency cells. A query scans the cells to get lower and upper bounds on every score, then
reads exact vectors by descending upper bound until no remaining candidate can enter its top k. This
is equivalent to ordering by lower bound with the negated score as the distance.

Queries are hash-partitioned into batches (the ``lot`` column), and each task searches one block for
one batch. Neither side is broadcast, and each task emits at most k rows per query.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 6
BLOCK_ROWS = 8192
QUERY_BATCH_ROWS = 8192

_COMPONENTS_PER_PARTITION = 1 << 21
_QUERIES_PER_SCAN = 64
_ROUNDING_TOLERANCE = 1e-10
_SCORE_LIMITS = np.iinfo(np.int64)
_BLOCK_SCHEMA = "block bigint, ids binary, marks binary, cells binary, exact binary"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def to_fixed_point(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each x in ``embedding``.

    Rows are dropped if the embedding is null or has a null or non-finite component.
    """
    doubles = F.col("embedding").cast("array<double>")
    vector = F.transform(doubles, lambda x: F.floor(x * scale)).alias("vector")
    valid = embeddings.filter(F.forall(doubles, lambda x: F.abs(x) < math.inf))
    return valid.select(F.col("vec_id").cast("bigint"), vector)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    lot_rows: int = QUERY_BATCH_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. Rows with a null id or vector are
    dropped. Queries are deduplicated, but duplicate vectors can each be returned. Missing
    components are treated as 0, and scores are clamped to the int64 range. If either input is
    empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.select("vec_id", "vector").dropna().distinct()
    vectors = vectors.select("vec_id", "vector").dropna()
    n_batches = _count_partitions(queries, lot_rows)
    n_blocks = _count_partitions(vectors, block_rows)

    blocks = vectors.withColumn("block", _hash_bucket(n_blocks)).groupBy("block")
    va_files = blocks.applyInArrow(_build_approximation_file, _BLOCK_SCHEMA).withColumn(
        "lot", _explode_buckets(n_batches)
    )
    query_batches = queries.withColumn("lot", _hash_bucket(n_batches)).withColumn(
        "block", _explode_buckets(n_blocks)
    )
    cogrouped = va_files.groupBy("block", "lot").cogroup(
        query_batches.groupBy("block", "lot")
    )
    hits = cogrouped.applyInArrow(
        partial(_search_block, k=k), "query_id bigint, vec_id bigint, score bigint"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ApproximationFile:
    """The VA-file for one block: vectors sorted by id, with their cell in every dimension."""

    def __init__(
        self, ids: np.ndarray, marks: np.ndarray, cells: np.ndarray, exact: np.ndarray
    ) -> None:
        self.ids = ids
        self.marks = marks.reshape(2**CELL_BITS + 1, -1)
        self.cells = cells.reshape(len(ids), -1)
        self.exact = exact.reshape(len(ids), -1)
        self.n_read = 0

    @classmethod
    def build(cls, ids: np.ndarray, exact: np.ndarray) -> ApproximationFile:
        """Quantise a matrix with one row per id; ``ids`` must be in ascending order."""
        quantiles = np.linspace(0, len(ids) - 1, 2**CELL_BITS + 1).astype(int)
        marks = np.sort(exact, axis=0)[quantiles]
        cells = [
            np.searchsorted(edges[1:-1], values)
            for edges, values in zip(marks.T, exact.T)
        ]
        return cls(ids, marks, np.column_stack(cells).astype(np.uint8), exact)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
        """Return this block's top ``k`` hits for each query, as (query id, vector id, score)."""
        edges = self.marks.astype(float)
        low, high = (
            np.take_along_axis(side, self.cells, axis=0) for side in (edges, edges[1:])
        )
        centres = (low + high) / 2
        radii = (high - low) / 2 + _ROUNDING_TOLERANCE * np.maximum(-low, high)
        hits = []
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            chunk = queries[start : start + _QUERIES_PER_SCAN]
            estimates = chunk @ centres.T
            errors = np.abs(chunk.astype(float)) @ radii.T
            lower_bounds = (estimates - errors).clip(
                _SCORE_LIMITS.min, _SCORE_LIMITS.max
            )
            upper_bounds = np.floor(estimates + errors).clip(
                _SCORE_LIMITS.min, _SCORE_LIMITS.max
            )
            for query_id, *args in zip(
                query_ids[start:].tolist(), chunk, lower_bounds, upper_bounds
            ):
                hits += [
                    (query_id, vec_id, -distance)
                    for distance, vec_id in self._refine(query_id, *args, k)
                ]
        return hits

    def _refine(
        self,
        query_id: int,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> list[tuple[int, int]]:
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) > k:
            candidates = candidates[
                upper_bounds[candidates]
                >= np.partition(lower_bounds[candidates], -k)[-k]
            ]
        candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
        top_hits: list[tuple[int, int]] = []
        batch_size = k
        while len(candidates):
            if len(top_hits) == k and top_hits[-1] < (
                -int(upper_bounds[candidates[0]]),
                self.ids[candidates[0]],
            ):
                break
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                2 * batch_size,
            )
            distances = (-score for score in self._exact_scores(batch, query))
            top_hits = sorted([*top_hits, *zip(distances, self.ids[batch].tolist())])[
                :k
            ]
        return top_hits

    def _exact_scores(self, row_indices: np.ndarray, query: np.ndarray) -> list[int]:
        self.n_read += len(row_indices)
        vectors = self.exact[row_indices]
        if (
            np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
        ).max() < _SCORE_LIMITS.max / 2:
            return (vectors @ query).tolist()
        scores = vectors.astype(object) @ query.astype(object)
        return [
            max(_SCORE_LIMITS.min, min(score, _SCORE_LIMITS.max)) for score in scores
        ]


def _count_partitions(vectors: DataFrame, max_rows: int) -> int:
    n_rows, n_components = vectors.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("vector")))
    ).first()
    return math.ceil(
        max(1, n_rows / max_rows, n_components / _COMPONENTS_PER_PARTITION)
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_buckets - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the same length."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().fill_null(0)
    return matrix


def _downcast(matrix: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed type that fits, as blocks are replicated per query batch."""
    return matrix.astype(np.min_scalar_type(min(matrix.min(), ~matrix.max())))


def _build_approximation_file(block: pa.Table) -> pa.Table:
    block = block.sort_by("vec_id")
    va_file = ApproximationFile.build(
        block["vec_id"].to_numpy(), _to_padded_matrix(block["vector"])
    )
    exact = _downcast(va_file.exact)
    arrays = {
        "ids": va_file.ids,
        "marks": va_file.marks,
        "cells": va_file.cells,
        "exact": exact,
    }
    serialised = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"block": block["block"][:1], **serialised})


def _search_block(block: pa.Table, lot: pa.Table, k: int) -> pa.Table:
    hits = []
    if block.num_rows and lot.num_rows:
        (serialised,) = block.to_pylist()
        exact_dtype = f"i{len(serialised['exact']) // len(serialised['cells'])}"
        dtypes = {
            "ids": np.int64,
            "marks": np.int64,
            "cells": np.uint8,
            "exact": exact_dtype,
        }
        va_file = ApproximationFile(
            **{
                name: np.frombuffer(serialised[name], dtype)
                for name, dtype in dtypes.items()
            }
        )
        width = va_file.exact.shape[1]
        hits = va_file.search(
            lot["vec_id"].to_numpy(),
            _to_padded_matrix(lot["vector"], width)[:, :width],
            k,
        )
    return pa.table(list(np.array(hits, np.int64).reshape(-1, 3).T), _HIT_SCHEMA.names)
