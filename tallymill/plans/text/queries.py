"""Built-in queries over ``documents``, ``peer_fetches`` and the keywords in ``list_lines``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.functions.times import utc_date
from tallymill.operators.keywords import find_keywords
from tallymill.operators.sizing import get_shuffle_partitions, repartition_small_input
from tallymill.plans.text.decoding import decode_body_column
from tallymill.plans.text.detection import with_detected_encoding
from tallymill.sources.catalog import read_list_lines, read_table

logger = logging.getLogger(__name__)


def _read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    keywords_df = read_list_lines(spark, data_dir, "keyword").select("line_text")
    if empty_count := keywords_df.where("line_text = ''").count():
        logger.warning("rejected %d empty keywords", empty_count)
    return keywords_df


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of every listed keyword in the documents."""
    return find_keywords(
        repartition_small_input(read_table(spark, data_dir, "documents")),
        "text",
        _read_keywords(spark, data_dir),
    )


def body_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every fetched body. Undecodable bodies are returned as hex, along with a Latin-1 fallback."""
    fetches_df = repartition_small_input(read_table(spark, data_dir, "peer_fetches"))
    return fetches_df.withColumn(
        "reading", decode_body_column("body", "is_html")
    ).selectExpr(
        "fetch_id",
        "reading.decided_by",
        "if(reading.decided_by = 'none', lower(hex(body)), reading.text) AS body_text",
        "if(reading.decided_by = 'none', reading.text, NULL) AS fallback_text",
    )


def body_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, fetches and distinct peers per keyword and day, regardless of body encoding."""
    fetches_df = repartition_small_input(
        read_table(spark, data_dir, "peer_fetches")
    ).select(
        "fetch_id",
        "peer_ip",
        utc_date("fetched_at").alias("fetch_date"),
        decode_body_column("body").text.alias("text"),
    )
    # Fix the partition count: ids compress so well that coalescing by shuffle size would create oversized partitions.
    ids_df = fetches_df.select("fetch_id").repartition(
        get_shuffle_partitions(spark), "fetch_id"
    )
    has_duplicate_ids = (
        ids_df.groupBy("fetch_id").count().where("count > 1").count() > 0
    )

    def aggregate_daily(counts_df: DataFrame) -> DataFrame:
        # Hits are already counted per row, so a shuffle by fetch is only needed if a fetch has multiple rows.
        if has_duplicate_ids:
            counts_df = counts_df.groupBy(
                "keyword", "fetch_date", "peer_ip", "fetch_id"
            ).agg(F.sum("hits").alias("hits"))
        return counts_df.groupBy("keyword", "fetch_date").agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("fetches"),
            F.count_distinct("peer_ip").alias("peers"),
        )

    return find_keywords(
        fetches_df, "text", _read_keywords(spark, data_dir), summarize=aggregate_daily
    )


def body_charset_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding of bodies not decodable by BOM, declared charset, UTF-8 or GB18030, and decode them."""
    undecoded_df = (
        repartition_small_input(read_table(spark, data_dir, "peer_fetches"))
        .where("NOT is_valid_utf8(string(body))")
        .transform(
            with_computed,
            "decided_by",
            decode_body_column("body", "is_html").decided_by,
        )
        .where("decided_by = 'none'")
    )
    return with_detected_encoding(
        undecoded_df.select("fetch_id", "body"), "body"
    ).withColumnRenamed("text", "body_text")


def unmarked_body_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding of every plain-text body with no declared charset, and decode it."""
    bodies_df = repartition_small_input(read_table(spark, data_dir, "unmarked_bodies"))
    return with_detected_encoding(bodies_df, "body").withColumnRenamed(
        "text", "body_text"
    )
