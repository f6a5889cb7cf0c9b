"""Licence notice detection using the Dice coefficient of word bigrams.

A licence may span a whole document or a single line, so several passages of each document are
compared with the templates: the full text, every span of sentences in which enough bigrams occur
in some template, and the paragraphs, lines and sentences of each span. Dice is at most
2 min(a, b) / (a + b) for sets of a and b bigrams, so only templates of a similar size are compared.

The templates are a literal in the query plan and the scan is a single projection of built-in
functions, so it needs no Python on the executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.llm.expressions import literal_array, literal_dataframe, bind_once
from signtally.llm.rows import doc_id, clean_text

MIN_DICE = 0.8

# Match up to a line break, or a sentence terminator that is not inside a word or number.
_SENTENCE = r"[^.!?\n]*+(?:[.!?](?=\w)[^.!?\n]*+)*+[.!?\n]?"
_GAP = "\x00"
_SPELLINGS = {"licence": "license", "https": "http"}


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]], min_dice: float = MIN_DICE
) -> DataFrame:
    """Return ``doc_id`` and ``matches`` (license, dice), best first, for each row of ``docs``.

    ``templates`` are (licence name, text) pairs, such as ``common_templates()``. Scoring ignores
    case, punctuation and line breaks. Each passage matches its closest template if the score is at
    least ``min_dice``. Matches are deduplicated by licence, and ties are broken by name. A null or
    empty text has no matches. Rows are processed independently, so null ids, duplicate rows and
    extra columns do not affect matching.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared = _prepare(docs.sparkSession, templates)
    template_array = literal_array(prepared, "license string, bigrams array<bigint>")
    known_bigrams = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )

    best_matches = F.transform(
        bind_once(
            _normalise_text(clean_text()),
            lambda text: _extract_passages(text, known_bigrams, min(0.5, min_dice / 2)),
        ),
        lambda passage: bind_once(
            _hash_bigrams(passage),
            lambda bigrams: _find_best_template(bigrams, template_array, min_dice),
        ),
    )
    ranked = F.sort_array(
        F.array_distinct(F.filter(best_matches, lambda match: match.isNotNull()))
    )
    return docs.select(doc_id(), bind_once(ranked, _best_per_license).alias("matches"))


def _prepare(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> list[dict]:
    """Hash each template's bigrams with the same expressions used for the documents."""
    records = [{"license": name, "text": text} for name, text in templates]
    templates_df = literal_dataframe(spark, records, "license string, text string")
    hashed = templates_df.select(
        "license", _hash_bigrams(_normalise_text(clean_text())).alias("bigrams")
    )
    return [row.asDict() for row in hashed.take(len(records)) if row.bigrams]


def _normalise_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _hash_bigrams(text: Column) -> Column:
    """Return the distinct 64-bit hashes of the word bigrams in ``text``."""

    def hash_pairs(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)), lambda w, i: F.xxhash64(words[i], w)
        )

    return F.array_distinct(
        bind_once(F.regexp_extract_all(text, F.lit(r"[\pL\pN]+"), 0), hash_pairs)
    )


def _split_sentences(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_SENTENCE), 0)


def _extract_passages(
    text: Column, known_bigrams: list[int], min_known_fraction: float
) -> Column:
    def has_enough_overlap(bigrams: Column) -> Column:
        n_known = F.size(F.filter(bigrams, lambda bigram: bigram.isin(known_bigrams)))
        return n_known >= min_known_fraction * F.size(bigrams)

    def split_span(span: Column) -> Column:
        paragraphs = F.split(span, r"\n[^\pL\pN\n]*+\n")
        lines = F.split(span, "\n")
        return F.concat(F.array(span), paragraphs, lines, _split_sentences(span))

    masked_sentences = F.transform(
        _split_sentences(text),
        lambda sentence: F.when(
            bind_once(_hash_bigrams(sentence), has_enough_overlap), sentence
        ).otherwise(_GAP),
    )
    spans = F.regexp_extract_all(
        F.array_join(masked_sentences, ""), F.lit(f"[^{_GAP}]+"), 0
    )
    multiword_spans = F.filter(
        spans, lambda span: span.rlike(r"[\pL\pN][^\pL\pN]++[\pL\pN]")
    )
    return F.array_distinct(
        F.array_append(F.flatten(F.transform(multiword_spans, split_span)), text)
    )


def _find_best_template(
    bigrams: Column, template_array: Column, min_dice: float
) -> Column:
    """Return the best match as (-dice, license), or null. Negating makes the best sort first."""

    def dice(n_common: Column, template: Column) -> Column:
        return 2 * n_common / (F.size(bigrams) + F.size(template["bigrams"]))

    def can_reach_threshold(template: Column) -> Column:
        return (
            dice(F.least(F.size(bigrams), F.size(template["bigrams"])), template)
            >= min_dice
        )

    def score_template(template: Column) -> Column:
        cost = -dice(F.size(F.array_intersect(bigrams, template["bigrams"])), template)
        return F.struct(cost.alias("cost"), template["license"].alias("name"))

    scored = F.transform(F.filter(template_array, can_reach_threshold), score_template)
    return F.array_min(F.filter(scored, lambda match: -match["cost"] >= min_dice))


def _best_per_license(ranked: Column) -> Column:
    deduplicated = F.filter(
        ranked, lambda m, i: F.array_position(ranked["name"], m["name"]) == i + 1
    )
    return F.transform(
        deduplicated,
        lambda m: F.struct(m["name"].alias("license"), (-m["cost"]).alias("dice")),
    )
