"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the full materialized output
of the previous one, so losing an executor only recomputes part of one stage. See each stage's operator for how it
handles nulls, duplicate rows, empty tables and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.mixing import assign_cyclic_weights, mix_sources
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.quality_rules import clean_documents
from tallymill.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from tallymill.llm.sharding import assign_shards, repartition_by_shard
from tallymill.session import build_session
from tallymill.sources.scratch import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty ones."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% five-word shingle overlap), plus rows with no words or no ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a ten-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row that has words up to three times so every source, including null, meets its target weight."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shuffled, size-bounded ``shard``, keeping copies of the same document apart."""
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    sharded_df = run(build_session("corpus-pipeline"), args.tables)
    repartition_by_shard(sharded_df).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
