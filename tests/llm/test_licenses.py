"""Tests for the license scan against reference Dice coefficients computed without pruning."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import pairwise

from signtally.llm.license_templates import common_templates
from signtally.llm.licenses import scan_licenses
from signtally.llm.queries import license_scan
from tests.llm.corpora import (
    documents,
    edge_case_docs,
    get_physical_plan,
    random_text,
    sample_rows,
)
from tests.support import collect_sorted, sample_dir

SAMPLE_NOTICES = {
    "All-Rights-Reserved": "all rights reserved",
    "Apache-2.0": "apache license",
    "CC-BY-NC-4.0": "cc by-nc",
    "GPL-3.0": "gnu general",
    "MIT": "mit license",
}


def scan_texts(texts: list[str], templates: list[tuple[str, str]]) -> list[list[tuple]]:
    matches_df = scan_licenses(documents(enumerate(texts)), templates)
    rows = collect_sorted(
        matches_df.select("doc_id", "matches.license", "matches.dice")
    )
    return [list(zip(names, scores)) for _, names, scores in rows]


def longest_template(name: str) -> str:
    return max((text for spdx, text in common_templates() if spdx == name), key=len)


def test_detects_sample_notices_without_python_udfs_or_shuffle(spark, capsys):
    expected = [
        (
            doc_id,
            ",".join(
                name
                for name, phrase in SAMPLE_NOTICES.items()
                if phrase in text.lower()
            ),
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.01")
    ]

    result = license_scan(spark, sample_dir("sf0.01"))

    assert collect_sorted(result.select("doc_id", "licenses")) == expected
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(result, capsys)
    )


def test_size_bounds_do_not_prune_matching_templates():
    def dice(*texts: str) -> float:
        a, b = (set(pairwise(text.split())) for text in texts)
        return 2 * len(a & b) / (len(a) + len(b))

    rng = random.Random(0)
    words = random_text(0, 60).split()
    templates = [(f"first {n:02d}", " ".join(words[:n])) for n in (3, 7, 13, 31, 60)]
    texts = [" ".join(words[rng.randrange(3) : rng.randrange(61)]) for _ in range(300)]
    best_matches = [
        min((-dice(text, template), name) for name, template in templates)
        for text in texts
    ]

    assert (-0.8, "first 31") in best_matches
    assert scan_texts(texts, templates) == [
        [(name, -neg_dice)] * (-neg_dice >= 0.8) for neg_dice, name in best_matches
    ]


def test_detects_licenses_in_files_headers_lines_and_sentences():
    mit = textwrap.fill(longest_template("MIT"), 60).replace(":", ":\n\n")
    header = textwrap.indent(textwrap.fill(longest_template("Apache-2.0"), 70), "# ")
    bsd = longest_template("BSD-3-Clause").replace(
        "the copyright holder nor", "Example Ltd nor"
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2020 A. Example\n\n{mit}": ["MIT"],
        f"{random_text(1, 900)}.\n{mit}\n{random_text(2, 900)}": ["MIT"],
        f"{header}\nimport os\n{random_text(3, 500)}": ["Apache-2.0"],
        bsd: ["BSD-3-Clause"],
        longest_template("BSD-2-Clause"): ["BSD-2-Clause"],
        f"{random_text(4, 30)}. RELEASED under the MIT Licence! {random_text(5, 30)}": [
            "MIT"
        ],
        "All rights reserved.\nLicensed under CC BY 4.0": [
            "All-Rights-Reserved",
            "CC-BY-4.0",
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "They lost their driving license under the bridge, and all the rights to it.": [],
    }

    actual = scan_texts(list(cases), common_templates())

    assert [[name for name, _ in matches] for matches in actual] == list(cases.values())


def test_edge_cases_match_no_license_and_ties_break_by_name():
    tied_templates = [
        ("b", "same three words"),
        ("a", "same three words"),
        ("no bigram", "one"),
    ]

    edge_case_rows = collect_sorted(
        scan_licenses(documents(edge_case_docs()), common_templates())
    )

    assert [matches for _, matches in edge_case_rows] == [[]] * len(edge_case_docs())
    assert scan_texts(["Same three words.", "one"], tied_templates) == [
        [("a", 1.0)],
        [],
    ]
    assert scan_texts([], tied_templates) == []
