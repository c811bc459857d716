import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallymill.llm.queries import shard_assignment
from tallymill.llm.sharding import assign_shards, write_shards
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import (
    Tables,
    assert_same_rows,
    group_by_key,
    normalize_rows,
    written_frames,
)

HASH_BITS = "left(lpad(bin(xxhash64(0, doc_id)), 64, '0'), 62)"


def make_variable_length_docs(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [(doc_id, "é" * rng.randrange(60)) for doc_id in range(count)]


def test_splits_only_oversized_buckets(scattered):
    docs_df = documents(
        scattered,
        [
            *make_variable_length_docs(400),
            (400, "x" * 200_000),
            (401, "x" * 999),
            (402, None),
            (None, ""),
        ],
    )
    hashes_df = docs_df.selectExpr("doc_id", HASH_BITS, "octet_length(text)")
    rows = [(doc_id, bits, size or 0) for doc_id, bits, size in hashes_df.collect()]
    buckets = brute_force.buckets([row[1:] for row in rows], 1000)
    expected = [
        (doc_id, size, f"s{buckets[bits]}", len(buckets[bits]))
        for doc_id, bits, size in rows
    ]
    result = check_and_drop_conflicting_columns(
        assign_shards(with_conflicting_columns(docs_df), 1000)
    )
    assert_same_rows(result.drop_columns(["text", "shard_hash"]), expected)


def test_splits_duplicate_ids_across_shards_within_size_limit(spark):
    rows = [
        *make_variable_length_docs(30),
        *[(7, "x" * 300)] * 20,
        *((None, "y" * size) for size in range(100, 130)),
    ]
    result = assign_shards(documents(spark, rows), 1000).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert (
        max(
            sum(row.n_bytes for row in shard)
            for shard in group_by_key(result, lambda row: row.shard).values()
        )
        <= 1000
    )


def test_shuffles_exact_duplicates_once_without_merging_near_identical_rows(spark):
    docs_df = spark.range(9002).selectExpr(
        "7 AS doc_id", "'text' AS text", "timestamp_micros(id div 9000) AS fetched"
    )
    with written_frames() as written:
        result = assign_shards(docs_df, 10_000)
    assert_same_rows(result.select(*docs_df.columns), docs_df)
    assert result.select("shard_hash").distinct().count() == 9002
    assert [
        df.count() for dfs in written.values() for df in dfs if "row" in df.columns
    ] == [2]


def test_adding_data_only_splits_shards_and_writes_one_file_per_shard(spark, tmp_path):
    initial_shards = dict(
        assign_shards(documents(spark, make_variable_length_docs(100)), 2000)
        .select("doc_id", "shard")
        .collect()
    )
    write_shards(
        documents(spark, make_variable_length_docs(200)), str(tmp_path / "shards"), 2000
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.select("doc_id", "text"), make_variable_length_docs(200))
    assert all(
        row.shard.startswith(initial_shards.get(row.doc_id, ""))
        for row in stored_df.collect()
    )
    assert {
        len(list(shard_dir.glob("*.parquet")))
        for shard_dir in tmp_path.glob("shards/shard=*")
    } == {1}


def test_spreads_duplicates_across_shards_with_deterministic_row_order(
    scattered, tmp_path
):
    def write_and_read_shards(
        rows: list[tuple], subdir: str, **kwargs
    ) -> dict[str, list[tuple]]:
        docs_df = documents(scattered, rows, "doc_id bigint, text string, place int")
        write_shards(docs_df, f"{tmp_path}/{subdir}", 1000, **kwargs)
        files = tmp_path.glob(f"{subdir}/*/*.parquet")
        return {
            file.parent.name: normalize_rows(pq.ParquetFile(file).read())
            for file in files
        }

    rows = [
        (*row, position)
        for position, row in enumerate(make_variable_length_docs(100) * 3)
    ]
    first_run = write_and_read_shards(rows, "first")
    assert first_run == write_and_read_shards(rows[::-1], "second")
    assert (
        len({(row[0], name) for name, shard in first_run.items() for row in shard})
        > 280
    )
    ordered_run = write_and_read_shards(rows, "ordered", order=["place"])
    assert (
        ordered_run
        == {
            name: sorted(shard, key=lambda row: row[2])
            for name, shard in first_run.items()
        }
        != first_run
    )


def test_query_matches_brute_force(spark, given_dir):
    docs_df = spark.read.parquet(f"{given_dir}/documents.parquet")
    rows = docs_df.selectExpr("doc_id", HASH_BITS, "octet_length(text)").collect()
    buckets = brute_force.buckets([row[1:] for row in rows], 30_000)
    expected = [
        (doc_id, size, f"s{buckets[bits]}", len(buckets[bits]))
        for doc_id, bits, size in rows
    ]
    assert len(set(buckets.values())) > 50
    assert_same_rows(shard_assignment(spark, given_dir, 30_000), expected)


def test_handles_empty_input_and_rejects_zero_max_bytes(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_bytes"):
        assign_shards(documents(spark, []), 0)


def test_query_reads_from_written_shards_containing_full_rows(
    spark, given_dir, empty_dir
):
    result = shard_assignment(spark, given_dir)
    assert [file.split("/")[-2] for file in result.inputFiles()] == ["shard=s"]
    stored_df = spark.read.parquet(*result.inputFiles()).drop(
        "n_bytes", "shard_depth", "shard_hash"
    )
    assert_same_rows(stored_df, Tables(given_dir).documents)
    assert (
        result.dtypes
        == assign_shards(stored_df.select("doc_id", "text"))
        .drop("text", "shard_hash")
        .dtypes
    )
    assert shard_assignment(spark, empty_dir).count() == 0


def test_corpus_within_size_limit_produces_single_shard(spark, given_dir):
    expected = [
        (doc.doc_id, len(doc.text.encode()), "s", 0)
        for doc in Tables(given_dir).documents
    ]
    assert_same_rows(shard_assignment(spark, given_dir), expected)
