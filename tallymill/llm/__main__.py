"""The tallymill CLI, extended with corpus processing commands: ``python -m tallymill.llm --help``."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallymill.cli import command, write_or_show, main, read_table_or_parquet
from tallymill.llm import repeated_passages, token_counts, url_filter
from tallymill.llm.decontamination import WINDOW_WORDS, drop_contaminated
from tallymill.llm.html_extraction import extract_main_text
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.minhash import MinHash
from tallymill.llm.mixing import mix_sources
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.prefix_trie import build_prefix_trie
from tallymill.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from tallymill.llm.quality_rules import clean_documents
from tallymill.llm.ranked_search import rank_documents
from tallymill.llm.sharding import MAX_SHARD_BYTES, write_shards
from tallymill.sources.stored_table import StoredTable


@command
def filter_urls(
    spark: SparkSession,
    pages: str,
    *,
    listed: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Judge pages by rules such as example.com/en/ and by a text file of blocked URLs."""
    rules = dict.fromkeys(allow, "allow") | dict.fromkeys(block, "block")
    write_or_show(
        url_filter.filter_urls(
            read_table_or_parquet(spark, pages),
            spark.read.text(listed).toDF("url"),
            rules,
        ),
        output,
    )


@command
def extract_text(spark: SparkSession, pages: str, *, output: str | None = None) -> None:
    """Extract the main text from web pages and drop the html column."""
    write_or_show(
        extract_main_text(read_table_or_parquet(spark, pages)).drop("html"), output
    )


@command
def clean(spark: SparkSession, docs: str, *, output: str | None = None) -> None:
    """Remove non-prose lines and drop documents that lose too much of their content."""
    write_or_show(clean_documents(read_table_or_parquet(spark, docs)), output)


@command
def score(
    spark: SparkSession, docs: str, *, labels: str, output: str | None = None
) -> None:
    """Train a quality model on a table of doc_id and quality labels, then score every document."""
    statistics = compute_document_statistics(read_table_or_parquet(spark, docs))
    write_or_show(
        score_quality(
            statistics,
            fit_quality_model(statistics, read_table_or_parquet(spark, labels)),
        ),
        output,
    )


@command
def deduplicate(
    spark: SparkSession,
    docs: str,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    output: str | None = None,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    write_or_show(
        drop_near_duplicates(
            read_table_or_parquet(spark, docs), MinHash(shingle_words, percent / 100)
        ),
        output,
    )


@command
def cut_repeats(
    spark: SparkSession,
    docs: str,
    *,
    window_words: int = repeated_passages.WINDOW_WORDS,
    output: str | None = None,
) -> None:
    """Remove passages that also appear in a document with a smaller ID."""
    write_or_show(
        repeated_passages.remove_repeated_passages(
            read_table_or_parquet(spark, docs), window_words
        ),
        output,
    )


@command
def prefix_trie(
    spark: SparkSession, conversations: str, *, output: str | None = None
) -> None:
    """List each distinct conversation prefix with its last turn and the savings from sharing it."""
    write_or_show(
        build_prefix_trie(read_table_or_parquet(spark, conversations)).with_texts(),
        output,
    )


@command
def rank(
    spark: SparkSession,
    docs: str,
    *,
    queries: str,
    top: int = 10,
    output: str | None = None,
) -> None:
    """Find the top documents by BM25 score for each query in a table of item_id and text."""
    write_or_show(
        rank_documents(
            read_table_or_parquet(spark, docs),
            read_table_or_parquet(spark, queries),
            top,
        ),
        output,
    )


@command
def decontaminate(
    spark: SparkSession,
    docs: str,
    *,
    benchmark: str,
    window_words: int = WINDOW_WORDS,
    output: str | None = None,
) -> None:
    """Drop documents that contain a passage from a benchmark."""
    write_or_show(
        drop_contaminated(
            read_table_or_parquet(spark, docs),
            read_table_or_parquet(spark, benchmark),
            window_words,
        ),
        output,
    )


@command
def licenses(spark: SparkSession, docs: str, *, output: str | None = None) -> None:
    """List the licenses declared in each document."""
    write_or_show(scan_licenses(read_table_or_parquet(spark, docs)), output)


@command
def count_tokens(
    spark: SparkSession,
    docs: str,
    *,
    vocabulary: str,
    cache: str,
    output: str | None = None,
) -> None:
    """Count the tokens in each document, tokenizing only texts that are not already in the cache directory."""
    counter = token_counts.TokenCounter(vocabulary)
    cache_table = StoredTable(spark, cache)
    write_or_show(
        token_counts.count_tokens(
            read_table_or_parquet(spark, docs), counter, cache_table
        ),
        output,
    )


@command
def mix(
    spark: SparkSession,
    docs: str,
    *,
    weights: str,
    budget: int | None = None,
    max_epochs: int = 3,
    size_column: str | None = None,
    output: str | None = None,
) -> None:
    """Interleave sources according to a CSV file of source and weight, up to a budget."""
    weights_df = spark.read.csv(weights, "source string, weight double")
    size = F.col(size_column) if size_column else None
    mixture = mix_sources(
        read_table_or_parquet(spark, docs),
        weights_df,
        budget=budget,
        max_epochs=max_epochs,
        size=size,
    )
    write_or_show(mixture.documents("mix_offset"), output)


@command
def shard(
    spark: SparkSession,
    docs: str,
    *,
    output: str,
    max_bytes: int = MAX_SHARD_BYTES,
    order: Sequence[str] = (),
) -> None:
    """Write documents as one Parquet file per shard, either shuffled or sorted by columns such as mix_offset."""
    write_shards(read_table_or_parquet(spark, docs), output, max_bytes, order=order)


if __name__ == "__main__":
    main()
