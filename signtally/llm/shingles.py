"""Hashed word n-gram shingles, MinHash signatures and Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signtally.llm.batches import find_run_boundaries
from signtally.llm.hashing import rolling_reduce, mix

_CHUNK_SIZE = 1024


def shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word n-grams.

    Text is lowercased and split on whitespace. A non-blank text with fewer than ``ngram_size``
    words produces one shorter shingle.
    """
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    words = pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.values.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
        encoded.indices
    ]
    for start, end in pairwise(words.offsets.to_pylist()):
        shingles = np.sort(
            rolling_reduce(hashes[start:end], min(ngram_size, end - start), mix)
        )
        yield (
            shingles[find_run_boundaries(shingles)[:-1]] if len(shingles) else shingles
        )


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature using the permutations defined by odd ``multipliers``."""
    signature = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _CHUNK_SIZE):
        permuted = shingles[start : start + _CHUNK_SIZE, None] * multipliers
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def jaccard_matrix(sets: Sequence[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between ``sets[left]`` and ``sets[right]``.

    The sets must be non-empty.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = shingles.argsort(kind="stable")
    doc_freqs = np.diff(find_run_boundaries(shingles[order]))
    is_shared = doc_freqs > 1
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(is_shared, doc_freqs)
    ]
    columns = np.repeat(np.arange(is_shared.sum()), doc_freqs[is_shared])

    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, is_shared.sum(), _CHUNK_SIZE):
        entries = slice(*columns.searchsorted([start, start + _CHUNK_SIZE]))
        incidence = np.zeros((len(sets), _CHUNK_SIZE), np.float32)
        incidence[set_indices[entries], columns[entries] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
