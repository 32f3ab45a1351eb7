"""Predefined jobs with the signature ``(spark, folder)`` that run on a corpus snapshot.

The folder contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<name>.parquet``. The ``TOKENIZER_DIR`` environment variable points to the tokenizer files.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from plugtrace.llm.decontamination import detect_contamination
from plugtrace.llm.embedding_duplicates import cluster_duplicate_embeddings
from plugtrace.llm.language import fit_languages, with_language
from plugtrace.llm.lexical_search import build_index, search
from plugtrace.llm.near_duplicates import cluster_near_duplicates
from plugtrace.llm.packing import pack_mixture
from plugtrace.llm.quality import fit_quality_model, with_quality_score
from plugtrace.llm.records import scan_records, write_records
from plugtrace.llm.repeated_passages import remove_repeated_passages
from plugtrace.llm.sharding import assign_shard, with_shards
from plugtrace.llm.tokens import Vocabulary, with_token_counts
from plugtrace.llm.urls import (
    ALLOW,
    BLOCK,
    fit_url_model,
    with_url_rules,
    with_url_verdicts,
)
from plugtrace.runtime import scratch_folder, repartition_for_parsing

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
RECORD_END_ID = 1
PACKING_END_ID = 2
WINDOW_TOKENS = 4096
TOKEN_LIMIT = 512
SHARDS = 8
MIN_QUALITY = 0.7
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# DuckDB SQL reference implementations of two jobs, for independent validation on a small snapshot.
BENCHMARK_NEIGHBOURS_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS holding, sum(tf) AS total FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * holding + 2)::DOUBLE / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * holding // total))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
    JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
PASSAGE_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest(list_transform(range(1, len(words) - 18),
            lambda n: array_to_string(words[n : n + 19], ' '))) AS passage
    FROM texts
), judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM places
), kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (doc_id)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a snapshot."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if they fit in one small file."""
    return repartition_for_parsing(read_table(spark, folder, "documents"))


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _is_in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _utf8_text() -> Column:
    return coalesce("text", lit("")).cast("binary")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read them back, and checksum each record."""
    dataset_path = scratch_folder(spark, "records")
    vocabulary = load_vocabulary(TRAINING_TOKENIZER)
    write_records(
        read_table(spark, folder, "documents"), dataset_path, vocabulary, RECORD_END_ID
    )
    return scan_records(spark, dataset_path).select(
        "doc_id",
        "start",
        expr("octet_length(ids) DIV 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    with_counts = with_token_counts(
        read_documents(spark, folder), load_vocabulary(COUNTING_TOKENIZER)
    )
    return with_counts.select(
        "doc_id",
        octet_length(_utf8_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item and its position."""
    return detect_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def rendezvous_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards by id, and report its assignment with nine."""
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(_utf8_text()).cast("long") + 1).alias("size"),
        crc32(_utf8_text()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = with_shards(digests, [1] * SHARDS, ties=["text_crc32"])
    return sharded.withColumn("grown_shard", assign_shard("doc_id", [1] * (SHARDS + 1)))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, folder))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, and predict on all of them."""
    is_held_out = _is_in_fold(3, 1)
    documents = read_documents(spark, folder)
    predictions = with_language(
        documents, fit_languages(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents into windows that each match the source distribution of the corpus."""
    vocabulary = load_vocabulary(TRAINING_TOKENIZER)
    return pack_mixture(documents, vocabulary, PACKING_END_ID, WINDOW_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, and return each piece's position and a checksum of its token ids."""
    return pack_for_training(read_documents(spark, folder)).drop("ids")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.98."""
    embeddings = repartition_for_parsing(read_table(spark, folder, "embeddings"))
    return cluster_duplicate_embeddings(embeddings, group_column="label")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on three quarters of the labels, and score all documents."""
    is_held_out = _is_in_fold(4, 2)
    documents = read_documents(spark, folder)
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return with_quality_score(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on rule-matched URLs."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    classified = with_url_verdicts(
        pages, URL_RULES, fit_url_model(with_url_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    index = build_index(read_documents(spark, folder))
    matches = search(index, read_table(spark, folder, "benchmark"))
    return matches.withColumnRenamed("query_id", "item_id")


def repeat_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and hash the remaining words."""
    # Skip single spaces when normalizing whitespace, which is much cheaper than matching them.
    normalized_text = trim(
        regexp_replace("text", r"[\t-\r][ \t-\r]*+| [ \t-\r]++", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
