"""Synthetic labelled sentences for training the PII model when a corpus has no labels.

All names and numbers are randomly generated; none comes from a real person.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from signtally.llm.expressions import literal_dataframe

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Template placeholders: # is a digit, % a digit from 2 to 8, ~ a hex digit and * a name. A trailing
# ! is a valid Luhn check digit, a trailing ^ an invalid one, and ?? are IBAN check digits.
_UNAMBIGUOUS_PII_TEMPLATES = {
    "email": [
        "*@*.example.com",
        "*.*##@example.org",
        "* [at] * [dot] net",
        "*(at)*.example",
        "*.* at * dot org",
    ],
    "ip": [
        "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
        "2001:db8:~~~::~~~~",
        "fe80::~~~~:~~~:~~~~",
    ],
    "card": [
        "4### #### #### ###!",
        "5###-####-####-###!",
        "%##############!",
        "37## ###### ####!",
        "4###########!",
        "4###.####.####.###!",
    ],
    "phone": [
        "(%##) 555-####",
        "%##-555-####",
        "%##.555.####",
        "+1 (###) 555-####",
        "+%# %# #######",
        "1-%##-555-####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/######",
        "(0%#) #######",
        "0%.##.##.##.##",
        "+%# %## ### ###",
        "+%##########",
    ],
    "ssn": ["%%#-%#-%###"],
    "iban": [
        "DE?? #### #### #### #### ##",
        "GB??BANK##############",
        "ES?? #### #### #### #### ####",
    ],
}
_CONTEXTUAL_PII_TEMPLATES = {
    "card": ["###############^", "#### #### #### ###^", "####-####-####-###^"],
    "phone": ["%#########", "555-####", "0%########", "%## ## ## ##", "%## ### ###"],
    "ssn": ["%%#%#%###", "%%# %# %###"],
    "iban": ["FR## #### #### #### #### #### ###"],
}
_NON_PII_TEMPLATES = [
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "20##-0%-2# 1#:3#:4#",
        "19##-20##",
        "(19##-19##)",
    ),
    *(
        "%.#.####.###",
        "%#.######",
        "+%#.#####",
        "% ### ###",
        "%#.###.###",
        "%## ###.##",
    ),
    *(
        "978-#-###-#####-#",
        "# ## ### #### ##",
        "%# %# %# %#",
        "10.####/####.###",
        "1#:3#:4#",
    ),
    *(
        "~~:~~:~~:~~:~~:~~",
        "*@#",
        "*@*",
        "*@latest",
        "add::face",
        "AB##CDEF####",
        "%###-%###",
    ),
    *("3##.%##.##.###", "16###########", "%%%%-%%", "1###.#.##.#"),
]
_PII_PREFIXES = {
    "email": ["E-mail:", "write to", "Kontakt", "courriel :", "correo"],
    "ip": ["client", "from IP address", "host", "Adresse"],
    "card": [
        "card number",
        "Visa",
        "Kreditkarte:",
        "carte bancaire",
        "tarjeta",
        "my card is",
    ],
    "phone": [
        "Tel.",
        "call me on",
        "phone:",
        "Telefon",
        "appelez le",
        "llame al",
        "mobile",
        "Fax",
    ],
    "ssn": ["SSN", "social security number", "SSN:", "taxpayer number"],
    "iban": ["IBAN", "bank account", "Konto:", "compte", "cuenta"],
}
_NON_PII_PREFIXES = [
    *(
        "order",
        "invoice no.",
        "ISBN",
        "serial number",
        "tracking code",
        "version",
        "item",
        "ID:",
    ),
    *("Bestellnummer", "Rechnung", "commande", "pedido", "total", "patent"),
]
_NAMES = [
    "anna",
    "lee",
    "müller",
    "josé",
    "zoë",
    "kim",
    "renée",
    "omar",
    "post",
    "studio",
    "nuñez",
]
_FILLER = "the we saw it was later and für die nicht avec les pour con una por here too".split()


def generate_training_examples(
    spark: SparkSession, n: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``n`` labelled sentences, each containing PII or a similar-looking non-PII value."""
    rng = random.Random(seed)
    return literal_dataframe(
        spark, [_generate_example(rng) for _ in range(n)], LABELLED_SCHEMA
    )


def _generate_example(rng: random.Random) -> dict:
    templates = rng.choice(
        [
            _UNAMBIGUOUS_PII_TEMPLATES,
            _CONTEXTUAL_PII_TEMPLATES,
            {None: _NON_PII_TEMPLATES},
        ]
    )
    kind, template = rng.choice(
        [(kind, template) for kind in templates for template in templates[kind]]
    )
    has_pii_prefix = kind is not None and rng.random() < 0.4
    is_pii = has_pii_prefix or templates is _UNAMBIGUOUS_PII_TEMPLATES
    words = rng.sample(_FILLER, rng.randrange(5))
    if has_pii_prefix:
        words.append(rng.choice(_PII_PREFIXES[kind]))
    elif not is_pii and rng.random() < 0.4:
        words.append(rng.choice(_NON_PII_PREFIXES))
    text = "".join(f"{word} " for word in words)
    spans = []
    for _ in range(
        rng.choice([1, 1, 1, 2]) if templates is _UNAMBIGUOUS_PII_TEMPLATES else 1
    ):
        value = _fill_template(template, rng)
        spans.append({"kind": kind, "start": len(text), "end": len(text) + len(value)})
        text += value + rng.choice([" ", " ", ". ", ", ", "\n"])
    text += " ".join(rng.sample(_FILLER, rng.randrange(4)))
    return {"text": text.rstrip(), "spans": spans if is_pii else []}


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {"#": "0123456789", "%": "2345678", "~": "0123456789abcdef", "*": _NAMES}
    value = re.sub("[#%~*]", lambda match: rng.choice(choices[match[0]]), template)
    if value.endswith(("!", "^")):
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        total = sum(digits[1::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[::2]
        )
        error = rng.randint(1, 9) if value.endswith("^") else 0
        return f"{value[:-1]}{(error - total) % 10}"
    if "??" in value:
        rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
        number = int("".join(str(int(character, 36)) for character in rotated))
        return value.replace("??", f"{98 - number % 97:02d}")
    return value
