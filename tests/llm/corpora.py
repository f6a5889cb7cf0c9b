"""Small edge-case corpora and test helpers. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df, sort_rows, sample_dir

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, added to inputs to expose name collisions.
CLASHING_NAMES = """key row kept digest data spans base proposals score lang_pred node group length
offset start ids matches copies content claim vector block lot rank sequence_id p""".split()

Doc = tuple[int | None, str | None]


def random_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no word 5-gram with text from any other seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlué", k=5)) for _ in range(n_words))


def edge_case_docs() -> list[Doc]:
    """Return docs with null or duplicate ids, duplicate rows, and null, empty, blank or long texts."""
    shared_text = random_text(1, 120)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n"),
        (3, shared_text),
        (3, shared_text),
        (3, random_text(2, 90)),
        (None, shared_text.replace(" ", "  ")),
        (None, random_text(3, 80)),
        (None, None),
        (-5, "😀 長\x00 \ufeff\u2028"),
        (2**62, random_text(4, 40_000)),
        (7, "a" * 30_000),
    ]


def documents(docs: Iterable[Doc], lang: str | None = "en") -> DataFrame:
    """Build a three-partition ``documents`` DataFrame with ``CLASHING_NAMES`` as extra columns."""
    rows = [
        (doc_id, text, lang, None, len(text) if text else None) for doc_id, text in docs
    ]
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    return make_df(rows, DOCUMENTS_SCHEMA).repartition(3).withColumns(extra_columns)


def sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{sample_dir(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def query_duckdb(data_dir: str | Path, table: str, sql: str) -> list[tuple]:
    """Run ``sql`` on one Parquet table in DuckDB and return the sorted rows."""
    connection = duckdb.connect()
    connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    return sort_rows(connection.sql(sql).fetchall())


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan of ``df`` as a string."""
    df.explain()
    return capsys.readouterr().out
