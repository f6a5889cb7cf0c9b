"""Jaccard similarity self-join of documents on word n-grams, using Chosen Path (CPSJoin).

Implements the algorithm of Christiani, Pagh and Sivertsen (2018). Each level of the recursion is
one Spark job shared by all runs:

1. Deduplicate documents by shingle set and compute a MinHash sketch for each distinct set.
2. In each run, bucket the sets by a sampled token. Split oversized buckets on further sampled
   tokens, with ``1 / threshold`` overlapping branches on average, so that a similar pair is
   expected to collide in one of them.
3. Compare the sketches in each small bucket by brute force and merge matching sets into candidate
   clusters.
4. Verify each cluster on the full shingle sets, which can also find links that every path missed.

Pairs are materialised only within a task, which emits a spanning forest and link counts. A bucket
or cluster too large for one task is partitioned into blocks, and each pair of blocks is a *tile*.
A set is replicated only to the tiles of its cluster where it has candidates, so long chains stay
cheap.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
from signtally.llm.components import connected_components, union_components
from signtally.llm.rows import ROW_KEY, row_key, clean_text
from signtally.llm.shingles import jaccard_matrix, min_hashes, shingle_sets
from signtally.llm.skew import join_totals
from signtally.session import checkpoint_to_shared_folder

SKETCH_TOKENS = 128

_BLOCK_SHINGLES = 1 << 19
_WORKING_BYTES = 1 << 22
_WORKING_PAIRS = 1 << 14
_TILE_KEYS = ("group", "low", "high")


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity and search settings for the Chosen Path join.

    ``recall`` is the probability of finding a worst-case pair: one exactly at ``threshold`` whose
    buckets exceed ``bucket_size`` at all ``max_depth`` levels.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 256
    max_depth: int = 6

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 0.999999):
            raise ValueError(
                "the threshold must be 0.2 to 1, and the recall at most 0.999999"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens, using up to 1% of the false-negative budget."""
        cdf = itertools.accumulate(map(self._chance_of, range(SKETCH_TOKENS + 1)))
        return next(n for n, prob in enumerate(cdf) if prob > (1 - self.recall) / 100)

    @cached_property
    def runs(self) -> int:
        """Number of search repetitions needed to reach the target recall."""
        return next(
            runs for runs in itertools.count(1) if self.recall_of(runs) >= self.recall
        )

    def recall_of(self, runs: int) -> float:
        """Return the probability of finding a worst-case pair in ``runs`` repetitions."""
        return sum(
            self._chance_of(n) * (1 - (1 - self._survival(n / SKETCH_TOKENS)) ** runs)
            for n in range(self.min_agreement, SKETCH_TOKENS + 1)
        )

    def _chance_of(self, agreement: int) -> float:
        mismatch_prob = (1 - self.threshold) ** (SKETCH_TOKENS - agreement)
        return (
            math.comb(SKETCH_TOKENS, agreement)
            * self.threshold**agreement
            * mismatch_prob
        )

    def _survival(self, similarity: float) -> float:
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        prob = similarity
        for _ in range(1, self.max_depth):
            prob = similarity * (
                1 - (1 - prob) ** min_branches * (1 - extra_branch_prob * prob)
            )
        return prob


def cluster_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets is at least
    the threshold. A class is a connected component, identified by its smallest id (nulls last);
    only that row is marked ``kept``. Exact copies and duplicate rows are linked like any others.
    A text that is null or has no words has no links. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = docs.select(row_key(), clean_text())
    signatures = texts.mapInArrow(
        partial(_compute_signatures, paths=paths),
        f"key {ROW_KEY}, digest binary, n_shingles bigint, sketch binary, roots array<bigint>",
    )
    sort_key = F.struct(
        F.col("key.doc_id").isNull().alias("anonymous"),
        "key",
        F.monotonically_increasing_id().alias("node"),
    )
    doc_signatures = checkpoint_to_shared_folder(
        signatures.withColumn("claim", sort_key).drop("key")
    )
    representative = F.min(F.struct("claim", "n_shingles", "sketch", "roots")).alias(
        "first"
    )
    sets = doc_signatures.groupBy("digest").agg(
        F.count("*").alias("copies"), representative
    )
    sets = checkpoint_to_shared_folder(
        sets.select("digest", "copies", "first.*", "first.claim.node")
    )

    buckets = _build_leaf_buckets(sets.filter("n_shingles > 0"), paths)
    clusters = connected_components(_find_candidate_edges(buckets, paths))
    links = checkpoint_to_shared_folder(
        _verify_clusters(clusters, buckets, sets, texts, paths)
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_partners"))
    clustered = _with_group(sets, connected_components(links.filter("node != parent")))
    clustered = checkpoint_to_shared_folder(
        clustered.drop("sketch", "roots").join(link_counts, "node", "left")
    )
    canonical_docs = clustered.groupBy("group").agg(F.min("claim").alias("head"))
    assignments = join_totals(
        clustered.filter("n_shingles > 0"), canonical_docs, "group"
    ).selectExpr("digest", "head", "copies - 1 + zeroifnull(n_partners) AS n_links")
    return doc_signatures.join(assignments, "digest", "left").selectExpr(
        "claim.key",
        "claim.key.doc_id",
        "coalesce(head, claim).key.doc_id AS class_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(head = claim, true) AS kept",
    )


def _build_leaf_buckets(sets: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return the members (node, sketch) of each leaf bucket (group, size) with multiple sets."""

    def with_bucket_sizes(members: DataFrame) -> DataFrame:
        sizes = members.groupBy("group").agg(F.count("*").alias("size"))
        return join_totals(members, sizes.filter("size > 1"), "group")

    roots = sets.select("node", F.posexplode("roots").alias("run", "token"))
    level = with_bucket_sizes(
        roots.select("node", F.xxhash64("run", "token").alias("group"))
    )
    level = level.join(sets.select("node", "sketch"), "node")
    is_large = F.col("size") > paths.bucket_size
    leaves = []
    level = checkpoint_to_shared_folder(level)
    while len(leaves) + 1 < paths.max_depth and not level.filter(is_large).isEmpty():
        leaves.append(level.filter(~is_large))
        level = checkpoint_to_shared_folder(
            with_bucket_sizes(
                _split_buckets(level.filter(is_large), 1 / paths.threshold)
            )
        )
    return reduce(DataFrame.unionByName, leaves, level)


def _split_buckets(members: DataFrame, branching_factor: float) -> DataFrame:
    """Split each bucket on its members' tokens at sketch positions sampled by hashing the path."""
    uniform_sample = F.pmod(F.xxhash64("group"), 1 << 30) / (1 << 30)
    branch = F.explode(F.sequence(F.lit(1), F.floor(uniform_sample + branching_factor)))
    position = F.pmod(F.hash("group", "branch"), SKETCH_TOKENS)
    child = F.xxhash64("group", "branch", F.substring("sketch", position + 1, F.lit(1)))
    return members.withColumn("branch", branch).select(
        "node", "sketch", child.alias("group")
    )


def _with_group(sets: DataFrame, components: DataFrame) -> DataFrame:
    grouped = sets.join(components, "node", "left").withColumn(
        "group", F.coalesce("parent", "node")
    )
    return grouped.drop("parent")


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _tiles(members: DataFrame, other_blocks: Column) -> DataFrame:
    """Replicate each member to the tiles that pair its ``block`` with each of ``other_blocks``.

    Rows are totally ordered within a partition, so a retried task emits the same spanning forest.
    """
    paired = members.withColumn("other", F.explode(other_blocks)).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    partitioned = paired.drop("other", "others", "size").repartition(*_TILE_KEYS)
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "block", "node")


def _find_candidate_edges(buckets: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return edges (node, parent) connecting sets with similar sketches within each bucket."""
    n_blocks = F.ceil(F.col("size") / paths.bucket_size)
    with_blocks = buckets.withColumn("block", _block(n_blocks))
    return _tiles(with_blocks, F.sequence(F.lit(0), n_blocks - 1)).mapInArrow(
        partial(_compare_sketches, min_agreement=paths.min_agreement),
        "node bigint, parent bigint",
    )


def _verify_clusters(
    clusters: DataFrame,
    buckets: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    paths: ChosenPathConfig,
) -> DataFrame:
    """Return the verified ``n_links`` and spanning-forest ``parent`` per tile and linked node."""
    members = _with_group(
        sets.select("node", "claim.key", "copies", "n_shingles"), clusters
    )
    load = F.greatest(
        F.count("*") / paths.bucket_size, F.sum("n_shingles") / _BLOCK_SHINGLES
    )
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(load).alias("n_blocks")
    )
    members = join_totals(members, sizes.filter("size > 1"), "group")
    members = checkpoint_to_shared_folder(
        members.withColumn("block", _block(F.col("n_blocks")))
    )
    candidate_blocks = _blocks_with_candidates(members.filter("n_blocks > 1"), buckets)
    with_texts = (
        members.join(texts, "key")
        .dropDuplicates(["node"])
        .join(candidate_blocks, "node", "left")
    )
    return _tiles(with_texts, F.coalesce("others", F.array("block"))).mapInArrow(
        partial(_compare_sets, paths=paths),
        "node bigint, parent bigint, n_links bigint",
    )


def _blocks_with_candidates(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """For each ``node``, list its cluster's blocks (``others``) that share a bucket with it."""
    memberships = members.join(
        buckets.select("node", F.col("group").alias("bucket")), "node"
    )
    memberships = memberships.select(
        "node", "block", F.xxhash64("group", "bucket").alias("meeting")
    )
    bucket_blocks = memberships.groupBy("meeting").agg(
        F.collect_set("block").alias("present")
    )
    other_blocks = F.array_distinct(F.flatten(F.collect_set("present"))).alias("others")
    return (
        join_totals(memberships, bucket_blocks, "meeting")
        .groupBy("node")
        .agg(other_blocks)
    )


def _compute_signatures(batches: Batches, paths: ChosenPathConfig) -> Batches:
    """Compute each document's shingle digest, shingle count, MinHash sketch and root tokens.

    Each run's root token keeps 64 bits to avoid false collisions; the sketch keeps 8 per token.
    """
    multipliers = np.random.PCG64(0).random_raw(SKETCH_TOKENS) | np.uint64(1)
    root_positions = np.arange(paths.runs) % SKETCH_TOKENS
    for batch in split_batches(batches, "text", _WORKING_BYTES):
        sets = list(shingle_sets(batch["text"], paths.shingle_words))
        tokens = np.array(
            [min_hashes(shingles, multipliers) for shingles in sets]
        ).view(np.int64)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                "n_shingles": [len(shingles) for shingles in sets],
                "sketch": [row.tobytes() for row in (tokens >> 24).astype(np.uint8)],
                "roots": list(tokens[:, root_positions]),
            }
        )


def _compare_sketches(batches: Batches, min_agreement: int) -> Batches:
    """Yield a spanning forest of each tile's pairs with at least ``min_agreement`` equal tokens."""
    for batch in rebatch_by_group(batches, *_TILE_KEYS):
        group, low, high, block = (
            batch[name].to_numpy() for name in (*_TILE_KEYS, "block")
        )
        block_end = _find_run_ends(group, low, high, block)
        first_candidate = np.where(
            low == high, np.arange(batch.num_rows) + 1, block_end
        )
        n_candidates = _find_run_ends(group, low, high) - first_candidate
        sketches = flatten_bytes(batch["sketch"])[0].reshape(-1, SKETCH_TOKENS)
        nodes, node_index = np.unique(batch["node"], return_inverse=True)
        roots = np.arange(len(nodes))
        for start, end in chunk_ranges(n_candidates, _WORKING_PAIRS):
            counts = n_candidates[start:end]
            left = np.repeat(np.arange(start, end), counts)
            right = (
                first_candidate[left]
                + np.arange(len(left))
                - sizes_to_offsets(counts)[left - start]
            )
            is_disconnected = roots[node_index[left]] != roots[node_index[right]]
            left = left[is_disconnected]
            right = right[is_disconnected]
            agreement = np.bitwise_count(
                (sketches[left] == sketches[right]).view(np.uint64)
            )
            is_similar = agreement.sum(axis=1) >= min_agreement
            union_components(
                roots, node_index[left[is_similar]], node_index[right[is_similar]]
            )
        forest = pa.record_batch({"node": nodes, "parent": nodes[roots]})
        yield forest.filter(nodes != nodes[roots])


def _compare_sets(batches: Batches, paths: ChosenPathConfig) -> Batches:
    for batch in rebatch_by_group(batches, *_TILE_KEYS):
        group, low, high, block = (
            batch[name].to_numpy() for name in (*_TILE_KEYS, "block")
        )
        block_end = _find_run_ends(group, low, high, block)
        copies = batch["copies"].to_numpy()
        nodes, node_index = np.unique(batch["node"], return_inverse=True)
        roots = np.arange(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        sets = itertools.chain.from_iterable(
            shingle_sets(chunk["text"], paths.shingle_words)
            for chunk in split_batches([batch], "text", _WORKING_BYTES)
        )
        for start, end in itertools.pairwise(
            find_run_boundaries(group, low, high).tolist()
        ):
            left_end = block_end[start] - start
            right_start = 0 if low[start] == high[start] else left_end
            tile = list(itertools.islice(sets, end - start))
            is_linked = (
                jaccard_matrix(tile, slice(left_end), slice(right_start, None))
                >= paths.threshold
            )
            left, right = np.nonzero(
                is_linked if right_start else np.triu(is_linked, 1)
            )
            left = start + left
            right = start + right_start + right
            np.add.at(n_links, node_index[left], copies[right])
            np.add.at(n_links, node_index[right], copies[left])
            union_components(roots, node_index[left], node_index[right])
        forest = pa.record_batch(
            {"node": nodes, "parent": nodes[roots], "n_links": n_links}
        )
        yield forest.filter(n_links > 0)


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    boundaries = find_run_boundaries(*columns)
    return np.repeat(boundaries[1:], np.diff(boundaries))
