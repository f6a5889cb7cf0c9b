"""Named queries that run the corpus operators on a directory of Parquet tables.

Each query applies one operator to a full table and returns digests instead of large outputs, so
that two runs or two corpora are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.llm import bpe, packing, pii
from signtally.llm.exact_dedup import find_duplicate_groups
from signtally.llm.html_examples import generate_training_pages
from signtally.llm.html_extraction import extract_main_text, fit_block_tree
from signtally.llm.jaccard_join import cluster_near_duplicates
from signtally.llm.language_id import detect_language, fit_language_profiles
from signtally.llm.license_templates import common_templates
from signtally.llm.licenses import scan_licenses
from signtally.llm.pii_examples import generate_training_examples
from signtally.llm.substring_dedup import remove_duplicate_substrings
from signtally.llm.vector_search import to_fixed_point, top_k
from signtally.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_file,
)
from signtally.sources.files import FileStore

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_JSON = "byte_bpe_50k.json"
LANGUAGE_FOLDS = 5
QUERY_EVERY = 50
NEIGHBOURS = 5

_REPARTITION_BYTE_RANGE = range(4 << 20, 128 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file that would otherwise use only one core."""
    store = FileStore(spark, data_dir)
    filename = f"{name}.parquet"
    df = spark.read.parquet(store.path(filename))
    if store.size(filename) in _REPARTITION_BYTE_RANGE and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table (doc_id, text, lang, source, n_chars)."""
    return read_corpus_table(spark, data_dir, "documents")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and return removal statistics per document."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = read_rank_file(resolve_tokenizer_file(RANK_FILE, tokenizer_dir))
    return bpe.round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        (F.length("ids") / bpe.ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the packed 1,024-token sequences and its token checksum."""
    vocabulary = read_tokenizer_json(
        resolve_tokenizer_file(TOKENIZER_JSON, tokenizer_dir)
    )
    chunks_df = packing.chunk_documents(docs_df, vocabulary)
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout that packs document chunks into as few 1,024-token sequences as possible."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII match counts by kind, and all detected spans."""

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    model = pii.fit_span_model(generate_training_examples(spark))
    return pii.detect_pii(read_documents(spark, data_dir), model).select(
        "row.doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(pii.format_spans(F.col("base")), 256).alias("base_sha256"),
        pii.format_spans(F.col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    clusters_df = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.select("doc_id", "class_id", "n_links")


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping navigation, ads, comments and markup."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, fit_block_tree(generate_training_pages(spark))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth out of training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS).eqNullSafe(0)
    docs_df = read_documents(spark, data_dir)
    predictions_df = detect_language(
        docs_df, fit_language_profiles(docs_df.filter(~held_out)), "doc_id"
    )
    flattened_df = predictions_df.select("row.doc_id", "lang_pred", "score")
    return flattened_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM texts WINDOW best AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    groups_df = find_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.drop("key").withColumnRenamed("digest", "text_sha256")


TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % {QUERY_EVERY} = 0)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= {NEIGHBOURS}
"""


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors_df = to_fixed_point(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(
        vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match and Dice score (null if none), and all matches."""
    matches_df = scan_licenses(read_documents(spark, data_dir), common_templates())
    return matches_df.selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).dice AS dice",
        "array_join(matches.license, ',') AS licenses",
    )
