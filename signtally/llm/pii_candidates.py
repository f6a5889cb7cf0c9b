"""Generate candidate PII spans and extract their format and context features.

All patterns use possessive or bounded quantifiers to avoid excessive backtracking and stack
overflows on long runs of digits or letters.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from signtally.llm.expressions import bind_once, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

_CONTEXT_CHARS = 32

# Matches that pass validation for their kind are PII regardless of context.
_BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# High-recall (kind, pattern) pairs, keyed by a cheaper prefilter pattern found in every match.
_GENERATORS = {
    "@": [
        ("email", r"(?<![\pL\pN._%+-])[\pL\pN._%+-]++@[\pL\pN-]++(?:\.[\pL\pN-]++)*+"),
    ],
    r"(?i)t(?:(?<=at)[\])]|(?<=do.)[ \])])": [
        (
            "email",
            r"(?i)(?<![\pL\pN._-])[\pL\pN._-]++"
            r"(?: ?[\[(]at[\])] ?[\pL\pN-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\pL\pN-]++)++"
            r"| at [\pL\pN-]++(?: dot [\pL\pN-]++)++)",
        ),
    ],
    ":": [
        ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    ],
    "[0-9]{2}": [
        (
            "card",
            r"(?<!\w)(?:\d{4}[ .-]\d{4,6}[ .-]\d{4,5}(?:[ .-]\d{4})?|\d{13,19})(?!\w)",
        ),
        (
            "phone",
            r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
        ),
        ("phone", r"(?<![\w+])[+(]?\d(?:[ ()./-]{0,2}\d){6,14}(?!\w)"),
        ("ssn", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"),
        (
            "iban",
            r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        ),
    ],
}

# English, German, French and Spanish keyword prefixes that indicate each PII kind, or a non-PII
# number.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|kontakt|write|schreib|courriel|correo",
    "ip": "ip|host|client|server|address|adresse",
    "card": "card|visa|mastercard|amex|credit|kreditkarte|karte|carte|tarjeta",
    "phone": "tel|tél|phone|call|mobil|móvil|cell|fax|handy|ruf|appel|llam",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|tracking|version|build|item|sku|ref|id|doi|patent|total"
    "|bestell|rechnung|artikel|commande|facture|pedido|factura"
)

_FORMAT_PATTERNS = {
    "date": r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?!\d)",
    "years": r"^\(?(?:1\d|20)\d\d(?:\D+(?:1\d|20)\d\d)+$",
    "amount": r"^[+(]?(?:\d+\.\d+|[1-9]\d{0,2}(?:[ .]\d{3})+(?:\.\d\d)?)$",
    "dotted_quad": r"^\d+(?:\.\d+){3}(?![.\d])",
    "area_code": r"^(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}$",
    "trunk_prefix": r"^\(?0\d{1,4}[ )./-]",
    "international": r"^\+[1-9]",
    "card_issuer": r"^[2-6]",
    "groups_of_four": r"^\w{4}(?:[ .-]\w{4}){3}",
    "social_security": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    "top_level_domain": r"(?i)(?:\.|dot\W{1,2})\pL{2,}$",
    "shortened_groups": r"\p{XDigit}{4}::|::\p{XDigit}{4}|^\p{XDigit}{4}:.*::",
    "wide_first_group": r"^[23fF]\p{XDigit}{3}:",
}


def find_base_spans(text: Column) -> Column:
    """Return rule-based spans (start, kind, end): leftmost matches that pass validation."""
    validators: dict[str, Callable[[Column], Column]] = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: ~value.rlike(r"[1-9]\d{3}|[3-9]\d\d|2[6-9]\d|25[6-9]"),
        "card": lambda value: F.length(_extract_digits(value)).between(14, 19)
        & _passes_luhn(value),
        "phone": lambda value: F.length(_extract_digits(value)).between(10, 15),
    }

    def find_valid_spans(source: Column, kind: str) -> Column:
        matches = _find_matches(source, _BASE_PATTERNS[kind], kind)
        return F.transform(
            F.filter(matches, lambda m: validators[kind](m["value"])),
            lambda m: m["span"],
        )

    email_spans = find_valid_spans(_prefilter_text(text, "@"), "email")
    numeric_spans = bind_once(
        _prefilter_text(text, "[0-9]"),
        lambda source: F.concat(
            *(find_valid_spans(source, kind) for kind in ("ip", "card", "phone"))
        ),
    )
    return F.concat(email_spans, numeric_spans)


def find_candidates(text: Column) -> Column:
    """Return all candidates, possibly overlapping, each with its ``span`` and ``features``."""

    def generate_candidates(prefilter: str) -> Column:
        return bind_once(
            _prefilter_text(text, prefilter),
            lambda source: F.concat(
                *(_find_matches(source, p, kind) for kind, p in _GENERATORS[prefilter])
            ),
        )

    return F.transform(
        F.concat(*map(generate_candidates, _GENERATORS)),
        lambda match: F.struct(
            match["span"].alias("span"), _extract_features(match).alias("features")
        ),
    )


def _prefilter_text(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text).otherwise("")


def _find_matches(text: Column, pattern: str, kind: str) -> Column:
    """Return leftmost non-overlapping matches as ``span``, ``value``, ``before`` and ``after``.

    Spark does not return match offsets, so they are computed by summing match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                F.struct(
                    (end - F.length(values[i])).alias("start"),
                    F.lit(KINDS.index(kind)).alias("kind"),
                    end.alias("end"),
                ).alias("span"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        split_text = F.when(F.size(values) > 0, F.split(text, pattern))
        return bind_once(split_text, lambda gaps: build_matches(values, gaps))

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _extract_features(match: Column) -> Column:
    kind = match["span"]["kind"]
    value = match["value"]
    before, after = match["before"], match["after"]
    has_keyword = F.array(
        *(before.rlike(rf"(?iu)\b(?:{_CONTEXT_KEYWORDS[name]})") for name in KINDS)
    )
    features = [
        *(kind == i for i in range(len(KINDS))),
        F.length(value),
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit(r"[\pL\pN]+")),
        F.size(F.array_distinct(F.regexp_extract_all(value, F.lit(r"[^\pL\pN]"), 0))),
        _passes_luhn(value),
        (kind == KINDS.index("iban")) & _passes_mod_97(value),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS.values()),
        has_keyword[kind],
        before.rlike(rf"(?iu)\b(?:{_NON_PII_KEYWORDS})\S*(?: \S+)? ?$"),
        before.rlike(r"(?:[#$€£=/]|\d[ .,-])$"),
        after.rlike(r"^(?:[ .,:/-]\d| ?[€£]| (?:EUR|USD|km|kg|bytes)\b)"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def _passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end and map A-Z to 10-35."""
    rotated = F.regexp_replace(value, r"^(.{4})(.*)$", "$2$1")
    characters = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    numbers = F.transform(characters, lambda c: F.conv(c, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return remainder == 1
