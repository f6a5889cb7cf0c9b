"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last preserve the columns of ``docs``, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from signtally.llm.exact_dedup import find_duplicate_groups
from signtally.llm.jaccard_join import cluster_near_duplicates
from signtally.llm.language_id import filter_known_languages, fit_language_profiles
from signtally.llm.pii import fit_span_model, redact
from signtally.llm.pii_examples import generate_training_examples
from signtally.llm.queries import packing_layout, read_documents
from signtally.llm.rows import filter_kept_rows
from signtally.session import build_session, new_job_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Filtering uses the detected language, not the document's own label, which may be null or wrong.
    """
    return filter_known_languages(docs, fit_language_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return filter_kept_rows(docs, find_duplicate_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster; documents with no words are kept."""
    return filter_kept_rows(docs, cluster_near_duplicates(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, keeping all rows and null texts."""
    return redact(docs, fit_span_model(generate_training_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 1,024-token sequences; null or empty text yields only an EOS token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packing layout of the remaining documents.

    Each stage's output is written as Parquet to ``folder/<stage name>`` and read back as the next
    stage's input. ``folder`` defaults to a new job folder on shared storage.
    """
    folder = folder or new_job_folder(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("folder", help="new shared folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.folder)
