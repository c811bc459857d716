"""Partition a corpus into size-bounded shards by extendible hashing, using only DataFrame operations.

A *bucket* contains the documents whose id hashes share a bit prefix, and its shard is named after that prefix. A
bucket splits on the next bit only while it exceeds the size limit, so adding data moves only the documents in
shards that split (Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", 1979).

The *directory* is indexed by a fixed number of leading bits, and several of its *slots* may point to the same
bucket. Slots that are still oversized overflow to a deeper page, so one large document does not repeatedly double
the whole directory. The directory is built from sizes alone, using partial aggregation before each shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.rows import packed, text_or_empty, unpack_with_results
from tallymill.operators.joins import lookup
from tallymill.operators.sequences import explode_sequence
from tallymill.sources.scratch import materialize

MAX_SHARD_BYTES = 64 * 2**20
_HASH_BITS = 62

# A slot still oversized after the first page usually contains one large document, which takes many bits to isolate.
_MIN_EXTRA_BITS = 8

# Up to this many copies of a row are exploded by the task that reads it. Larger counts are spread across tasks first.
_SMALL_DUPLICATE_COUNT = 16
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``shard``, ``shard_depth`` and ``shard_hash`` to every row of ``docs``.

    A shard's name is ``s`` followed by the first ``shard_depth`` bits of its rows' ``shard_hash``, e.g. ``s0110``.
    Its texts total at most ``max_bytes`` unless they all have the same hash, as with a single oversized document.

    Rows with the same ``doc_id``, including null, are hashed with a discriminator, so copies of a document in a
    data mix are spread across shards. Null or empty text counts as zero bytes. Other columns pass through unless a
    result column replaces them. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    rows = packed(
        docs,
        doc_id=F.col("doc_id"),
        n_bytes=F.octet_length(text_or_empty()).cast("bigint"),
    )
    shard_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "repeat"), 64 - _HASH_BITS
    )
    rows = _with_duplicate_discriminator(rows).select(
        "row", "n_bytes", shard_hash.alias("hash")
    )
    directory = _build_directory(materialize(rows.drop("row"), "sizes"), max_bytes)
    for bits, page in directory.items():
        entries = page.selectExpr("slot", f"bucket AS bucket{bits}")
        rows = lookup(rows.withColumn("slot", _hash_prefix(bits)), entries, ["slot"])
    rows = rows.withColumn(
        "bucket", F.coalesce(*(f"bucket{bits}" for bits in directory))
    )
    shard_expr = "concat('s', substr(bin(shiftleft(1L, bucket.depth) + bucket.prefix), 2)) AS shard"
    rows = rows.selectExpr(
        "row",
        "n_bytes",
        shard_expr,
        "bucket.depth AS shard_depth",
        "hash AS shard_hash",
    )
    return unpack_with_results(rows, "n_bytes", "shard", "shard_depth", "shard_hash")


def repartition_by_shard(
    sharded_docs: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Repartition the output of `assign_shards` by shard, sorting each shard by ``order`` and then by hash.

    Without ``order``, sorting by hash gives each shard a deterministic pseudorandom row order.
    """
    return sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", *order, "shard_hash"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = MAX_SHARD_BYTES,
    seed: int = 0,
    order: Sequence[str] = (),
) -> None:
    """Write one Parquet file per shard to the new directory ``path``, in partitions such as ``shard=s0110``."""
    repartition_by_shard(assign_shards(docs, max_bytes, seed), order).write.partitionBy(
        "shard"
    ).parquet(path)


def _with_duplicate_discriminator(rows: DataFrame) -> DataFrame:
    """Add a ``repeat`` column that distinguishes rows with the same ``doc_id``.

    It is null for an id's only row, or for the first copy if all its rows are identical. Only rows whose id may be
    duplicated are shuffled, and each task shuffles only one copy of identical rows.
    """
    duplicate_ids = materialize(
        rows.groupBy("doc_id").count().where("count > 1").drop("count"), "repeated"
    )
    if duplicate_ids.isEmpty():
        return rows.withColumn("repeat", F.lit(None).cast("string"))
    bloom = BlockedBloomFilter.of(duplicate_ids, "doc_id")
    row_hash = F.xxhash64(F.to_json("row", _LOSSLESS_TIMESTAMP_OPTIONS)).alias(
        "variant"
    )
    grouped = bloom.possible_hits(rows, "doc_id").groupBy("doc_id", "n_bytes", row_hash)
    distinct = materialize(
        grouped.agg(F.first("row").alias("row"), F.expr("count(*) - 1 AS last")),
        "repeats",
    )
    conflicting_ids = (
        distinct.groupBy("doc_id")
        .agg(F.expr("count(*) > 1 AS is_varied"))
        .where("is_varied")
    )
    distinct = lookup(
        distinct,
        materialize(conflicting_ids, "varied"),
        ["doc_id"],
        nulls_match=True,
        salt_by="variant",
    )

    few_copies = distinct.where(distinct.last < _SMALL_DUPLICATE_COUNT).withColumn(
        "copy", F.expr("explode(sequence(0L, last))")
    )
    many_copies = explode_sequence(
        distinct.where(distinct.last >= _SMALL_DUPLICATE_COUNT),
        F.lit(0),
        distinct.last,
        "copy",
    )
    discriminator_expr = "nullif(concat_ws(' ', if(is_varied, variant, NULL), nullif(copy, 0)), '') AS repeat"
    labeled = few_copies.unionByName(many_copies).selectExpr(
        *rows.columns, discriminator_expr
    )
    return labeled.unionByName(
        bloom.sure_misses(rows, "doc_id"), allowMissingColumns=True
    )


def _hash_prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", _HASH_BITS - bits)


def _build_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build the directory pages, keyed by prefix length. Slots with a null ``bucket`` overflow to the next page."""
    pages = {}
    max_slot_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    bits = (max_slot_bytes // max_bytes).bit_length() + 1
    while True:
        sizes = sizes.withColumn("slot", _hash_prefix(bits))
        pages[bits] = materialize(
            _build_directory_page(sizes, min_depth, bits, max_bytes), "directory"
        )
        oversized_slots = pages[bits].where("bucket IS NULL")
        max_slot_bytes = oversized_slots.agg(F.max("bytes")).first()[0]
        if max_slot_bytes is None:
            return pages
        sizes = materialize(
            lookup(sizes, oversized_slots, ["slot"], "left_semi", salt_by="hash"),
            "sizes",
        )
        extra_bits = max(
            (max_slot_bytes // max_bytes).bit_length() + 1, _MIN_EXTRA_BITS
        )
        min_depth = bits + 1
        bits = min(bits + extra_bits, _HASH_BITS)


def _build_directory_page(
    sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each occupied slot to its shallowest ancestor bucket that fits the size limit or cannot be split."""
    rows = sizes.selectExpr("slot", "n_bytes AS bytes", "hash AS low", "hash AS high")
    agg_functions = {"bytes": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [
        aggregate(name).alias(name) for name, aggregate in agg_functions.items()
    ]
    slots = materialize(rows.groupBy("slot").agg(*agg_exprs), "slots")
    prefixes = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(bits)))
    )
    prefixes = prefixes.withColumn(
        "prefix", F.expr(f"shiftrightunsigned(slot, {bits} - depth)")
    )
    buckets = (
        prefixes.groupBy("depth", "prefix")
        .agg(*agg_exprs)
        .where(f"bytes <= {max_bytes} OR low = high")
    )
    buckets = buckets.selectExpr("depth", "prefix", "struct(depth, prefix) AS bucket")
    ancestors = lookup(
        prefixes, materialize(buckets, "buckets"), ["depth", "prefix"], salt_by="slot"
    )
    return ancestors.groupBy("slot", "bytes").agg(F.min("bucket").alias("bucket"))
