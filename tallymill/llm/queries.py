"""Predefined queries that apply the corpus operators to full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.decontamination import find_contamination
from tallymill.llm.html_extraction import extract_main_text
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.minhash import MinHash
from tallymill.llm.mixing import assign_cyclic_weights, mix_sources
from tallymill.llm.near_duplicates import find_near_duplicates
from tallymill.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from tallymill.llm.quality_rules import assess_quality
from tallymill.llm.ranked_search import rank_documents
from tallymill.llm.repeated_passages import remove_repeated_passages
from tallymill.llm.rows import text_or_empty
from tallymill.llm.sharding import MAX_SHARD_BYTES, write_shards
from tallymill.llm.token_counts import TokenCounter, count_tokens
from tallymill.operators.sizing import repartition_small_input
from tallymill.sources.catalog import table_path
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.stored_table import create_scratch_table

SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, with a 20% holdout set excluded from model training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    statistics = compute_document_statistics(_texts(spark, data_dir))
    model = fit_quality_model(
        statistics, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores = score_quality(statistics, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and count and hash the matching item ids."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(contamination.item_ids.cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("bigint")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    pages = extract_main_text(
        repartition_small_input(read_corpus_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write shards (up to 64 MiB of text by default) to scratch space and read back each document's shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "shards")
    write_shards(docs, path, max_bytes)
    # Use an explicit schema, because an empty corpus writes no files to infer it from.
    schema = (
        docs.select("doc_id")
        .schema.add("n_bytes", "long")
        .add("shard", "string")
        .add("shard_depth", "integer")
    )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using three-word shingles and 85% Jaccard similarity."""
    return find_near_duplicates(
        _texts(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(_texts(spark, data_dir)).withColumn(
        "licenses", F.array_join("licenses", ",")
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the byte-level BPE tokens in every document, starting with an empty cache.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    counter = TokenCounter(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, counter, create_scratch_table(spark, "token-cache"))
    return counts.withColumn("over_limit", counts.n_tokens > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the number of lines each rule removes, and whether it is kept."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_columns = [
        "punctuation_lines",
        "navigation_lines",
        "boilerplate_lines",
        "removed_chars",
    ]
    return assess_quality(_texts(spark, data_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier 50-word windows, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_passages(_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark"), top=10
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
