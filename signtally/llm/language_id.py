"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent letter n-grams of a language or a document. Each document is
assigned the language whose profile has the smallest out-of-place distance to its own. N-grams are
one to three characters long, case-insensitive, and include word boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signtally.llm.batches import Batches, sizes_to_offsets, split_batches
from signtally.llm.rows import clean_text
from signtally.llm.shipping import broadcast_model

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 2_000
MIN_SCORE = 0.1

_SLICE_BYTES = 1 << 18
_CODE_POINT_BITS = 21
_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles as parallel arrays of n-gram, language index and rank, sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def closest(self, ranked_ngrams: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        if not len(ranked_ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        starts = np.searchsorted(self.grams, ranked_ngrams)
        n_entries = np.searchsorted(self.grams, ranked_ngrams, side="right") - starts
        doc_ranks = np.repeat(np.arange(len(ranked_ngrams)), n_entries)
        entries = (starts - sizes_to_offsets(n_entries)[:-1])[doc_ranks] + np.arange(
            len(doc_ranks)
        )
        # An n-gram missing from a profile gets the maximum penalty, ``size``, so it contributes 0.
        rank_scores = self.size - np.abs(self.ranks[entries] - doc_ranks)
        similarity = np.bincount(self.owners[entries], rank_scores, len(self.languages))
        best = similarity.argmax()
        return self.languages[best], similarity[best] / (self.size * len(ranked_ngrams))


def fit_language_profiles(
    labelled: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Fit n-gram profiles on the full ``text`` of every row with a non-null ``lang``.

    Only the profiles are collected to the driver. To bound the broadcast size, raise ``ValueError``
    if they exceed ``MAX_LANGUAGES * size`` entries. Frequency ties are broken by n-gram length,
    then by code points.
    """
    examples = labelled.filter(F.col("lang").isNotNull()).select("lang", clean_text())
    partial_counts = examples.mapInArrow(
        _count_by_language, "lang string, gram bigint, n bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams = counts.withColumn("place", rank).filter(F.col("place") <= size)
    entries = top_ngrams.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("gram")
    if entries.num_rows > MAX_LANGUAGES * size:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams = entries["gram"].to_numpy()
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), size, ngrams, language_indices, ranks)


def detect_language(
    docs: DataFrame, profiles: LanguageProfiles, *passthrough_cols: str
) -> DataFrame:
    """Return ``lang_pred``, ``score`` and a ``row`` struct of ``passthrough_cols`` per document.

    Predictions depend only on the full ``text``, so null ids and duplicate rows need no special
    handling. A text that is null or has no letters gets ``und`` with score 0, as does every text if
    ``profiles`` is empty. Ties are broken by language name. No shuffle is required, and empty input
    returns no rows.
    """
    load_profiles = broadcast_model(docs.sparkSession, profiles)

    def classify(batches: Batches) -> Batches:
        model = load_profiles()
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            code_points, offsets = _to_code_points(batch["text"].to_pylist())
            ranked = (
                _top_ngrams(code_points[start : end + 2], model.size)
                for start, end in pairwise(offsets)
            )
            languages, scores = zip(*map(model.closest, ranked))
            yield pa.record_batch(
                {"row": batch["row"], "lang_pred": languages, "score": scores}
            )

    rows = docs.select(
        F.struct(*passthrough_cols or ["doc_id"]).alias("row"), clean_text()
    )
    schema = (
        StructType([rows.schema["row"]])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return rows.mapInArrow(classify, schema)


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score above ``min_score`` in any language.

    If ``profiles`` is empty, texts cannot be scored, so every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(clean_text().rlike(r"\pL"))
    return (
        detect_language(docs, profiles, "*")
        .filter(F.col("score") > min_score)
        .select("row.*")
    )


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in split_batches([language_batch], "text", _SLICE_BYTES):
                ngrams, counts = _count_ngrams(
                    _to_code_points(chunk["text"].to_pylist())[0]
                )
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})


def _to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts as lowercase code points, and the offset of each text.

    Non-letters become word boundaries. Each text starts at its offset + 2 and has a boundary on
    either side.
    """
    code_points = np.frombuffer(f"  {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    lowercase_lookup = np.full(code_points.max() + 1, _BOUNDARY, np.uint32)
    for letter in filter(
        str.isalpha, map(chr, np.flatnonzero(np.bincount(code_points)))
    ):
        lowercase_lookup[ord(letter)] = ord(letter.lower()[0])
    return lowercase_lookup[code_points], sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the bit-packed n-grams at every position except the first and last."""
    codes = code_points.astype(np.int64)
    previous = codes[:-2]
    current = codes[1:-1]
    following = codes[2:]
    in_word = current != _BOUNDARY
    bigrams = current << _CODE_POINT_BITS | following
    trigrams = previous << 2 * _CODE_POINT_BITS | bigrams
    return np.concatenate(
        [
            current[in_word],
            bigrams[in_word | (following != _BOUNDARY)],
            trigrams[in_word],
        ]
    )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, halving very long input recursively."""
    if len(code_points) <= 2 * _SLICE_BYTES:
        return np.unique(_extract_ngrams(code_points), return_counts=True)
    middle = len(code_points) // 2
    halves = _count_ngrams(code_points[: middle + 2]), _count_ngrams(
        code_points[middle:]
    )
    ngrams, counts = map(np.concatenate, zip(*halves))
    distinct, inverse_indices = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse_indices, counts).astype(np.int64)


def _top_ngrams(code_points: np.ndarray, size: int) -> np.ndarray:
    distinct, counts = _count_ngrams(code_points)
    return distinct[np.argsort(-counts, kind="stable")[:size]]
