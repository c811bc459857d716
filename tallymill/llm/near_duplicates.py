"""Cluster near-duplicate documents with MinHash LSH and odd sketches.

1. Sketch every text in a single pass. Documents with identical shingle sets are deduplicated into one *member*.
2. Treat members that share an LSH band as candidates. Compare their odd sketches and group those that may be
   similar into candidate clusters. This step does not shuffle any text.
3. Load the texts of clustered members once, and verify the edges against their full shingle sets.
4. Compute the connected components of the verified edges.

Each step emits only spanning edges. An LSH bucket that is too large for one task becomes a single candidate
cluster and is split by exact comparison in step 3, so no candidate is dropped because of its bucket's size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.llm.bloom import BlockedBloomFilter, bloom_anti_join
from tallymill.llm.minhash import SKETCH_TYPE, MinHash
from tallymill.llm.rows import (
    packed,
    text_or_empty,
    text_variant_hash,
    unpack_with_results,
)
from tallymill.llm.set_links import find_spanning_edges
from tallymill.llm.texts import map_texts
from tallymill.operators.components import connected_components, label_components
from tallymill.operators.joins import lookup, lookup_exploded
from tallymill.sources.scratch import materialize

MAX_MEMBERS_PER_TASK = 128

# Small enough that a slice's shingles stay in the CPU cache while all permutations are applied.
_SKETCH_SLICE_BYTES = 2**19


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    task_members: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Full texts are tokenized on ASCII whitespace and compared ignoring ASCII case. ``component_id`` is the minimum
    integer ``doc_id`` in the connected component of near duplicates, and that document is flagged as ``kept``.

    A text that is null or has no words has no shingles and never matches. Rows that share a ``doc_id`` count as
    one document, which can match through any of their texts. A row with a null id never matches and is kept.
    Other columns are ignored, and empty input produces empty output. ``task_members`` limits how many texts one
    task compares at a time and does not affect the result.
    """
    sketch = map_texts(minhash.sketches, SKETCH_TYPE, slice_bytes=_SKETCH_SLICE_BYTES)
    sketches = with_computed(
        docs.select("doc_id", text_variant_hash(), "text"), "sketch", sketch
    )
    sketches = materialize(sketches.select("doc_id", "variant", "sketch.*"), "sketches")
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    members = _deduplicate_shingle_sets(valid_sketches)

    clusters = connected_components(
        _find_candidate_edges(members, minhash, task_members)
    ).toDF("member", "group")
    near_edges = find_spanning_edges(
        _load_shingle_sets(clusters, members, docs, minhash),
        minhash.threshold,
        task_members,
    )
    representatives = members.selectExpr("digest", "doc_id AS b")
    exact_edges = lookup(
        valid_sketches.selectExpr("digest", "doc_id AS a"),
        representatives,
        ["digest"],
        "inner",
        salt_by="a",
    )

    components = lookup(
        sketches.select("doc_id", "n_shingles"),
        _min_id_per_component(near_edges.union(exact_edges.select("a", "b"))),
        ["doc_id"],
    )
    components = components.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return components.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    task_members: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Keep one unchanged row of ``docs`` per `find_near_duplicates` component, plus all rows with a null id.

    If several rows share the retained id, one whose text sorts first is kept.
    """
    id_counts = (
        find_near_duplicates(docs, minhash, task_members)
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize(
        id_counts.where("doc_id IS NOT NULL AND (NOT kept OR count > 1)"), "affected"
    )
    rows = packed(docs, doc_id=F.col("doc_id"), text=text_or_empty())
    deduplicated = bloom_anti_join(rows, affected_ids.select("doc_id")).select("row")
    non_unique_ids = affected_ids.where("kept").select("doc_id")
    if not non_unique_ids.isEmpty():
        rows_by_id = lookup(rows, non_unique_ids, ["doc_id"], "left_semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.union(
            rows_by_id.agg(F.min_by("row", "text").alias("row")).select("row")
        )
    return unpack_with_results(deduplicated)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the first document for each distinct shingle set and assign it the surrogate key ``member``."""
    first_doc = F.min_by(
        F.struct("doc_id", "variant", "bands", "parity"), F.struct("doc_id", "variant")
    )
    representatives = sketches.groupBy("digest").agg(first_doc.alias("first"))
    return materialize(
        representatives.select(
            F.monotonically_increasing_id().alias("member"), "digest", "first.*"
        ),
        "members",
    )


def _find_candidate_edges(
    members: DataFrame, minhash: MinHash, task_members: int
) -> DataFrame:
    """Return edges that connect members sharing an LSH band, unless their odd sketches rule out a match."""
    entries = members.select("member", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("member").alias("first")
    )
    shared_buckets = materialize(buckets.where("n > 1"), "buckets")
    entries = BlockedBloomFilter.of(shared_buckets, "bucket").possible_hits(
        entries, "bucket"
    )
    entries = materialize(
        lookup_exploded(entries, shared_buckets, ["bucket"], salt_by="member"),
        "entries",
    )

    large_bucket_edges = entries.where(entries.n > task_members).selectExpr(
        "member AS a", "first AS b"
    )
    small_bucket_entries = lookup_exploded(
        entries.where(entries.n <= task_members),
        members.select("member", "parity"),
        ["member"],
    )
    bucket_members = small_bucket_entries.groupBy("bucket").agg(
        F.collect_list(F.struct("member", "parity")).alias("mates")
    )
    return (
        bucket_members.select("mates")
        .mapInArrow(partial(_filter_by_odd_sketch, minhash), "a bigint, b bigint")
        .union(large_bucket_edges)
    )


def _filter_by_odd_sketch(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare odd sketches within each bucket, vectorized over the batch by pairing entries at offsets 1, 2, ..."""
    for batch in batches:
        entries = batch["mates"].flatten()
        bucket_sizes = pc.list_value_length(batch["mates"]).to_numpy()
        members, member_indices = np.unique(
            entries.field("member").to_numpy(), return_inverse=True
        )
        parity = (
            entries.field("parity")
            .flatten()
            .to_numpy()
            .reshape(-1, minhash.parity_words)
        )
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        roots = np.arange(len(members))
        remaining = np.arange(len(entries))
        for offset in count(1):
            remaining = remaining[remaining + offset < bucket_ends[remaining]]
            if not len(remaining):
                break
            unconnected = remaining[
                roots[member_indices[remaining]]
                != roots[member_indices[remaining + offset]]
            ]
            similarity = minhash.estimate(
                parity[unconnected], parity[unconnected + offset]
            )
            matches = unconnected[similarity >= minhash.lowest_plausible_estimate()]
            roots = label_components(
                len(members),
                roots[member_indices[matches]],
                roots[member_indices[matches + offset]],
            )[roots]
        yield pa.record_batch({"a": members, "b": members[roots]})


def _load_shingle_sets(
    clusters: DataFrame, members: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Load the shingle sets of clustered members. A Bloom filter prunes other texts before the shuffle."""
    candidates = materialize(
        lookup_exploded(
            clusters, members.select("member", "doc_id", "variant"), ["member"]
        ),
        "wanted",
    )
    texts = BlockedBloomFilter.of(candidates, "doc_id").possible_hits(
        docs.select("doc_id", "text"), "doc_id"
    )
    texts = lookup_exploded(
        texts.select("*", text_variant_hash()), candidates, ["doc_id", "variant"]
    )
    texts = texts.selectExpr(
        "group", "member", "bigint(doc_id) AS node", "text"
    ).distinct()
    return with_computed(
        texts, "tokens", map_texts(minhash.shingle_sets, "array<bigint>")
    )


def _min_id_per_component(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in ``edges`` to the minimum id in its connected component."""
    components = connected_components(edges)
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id")),
        "classes",
    )
    labelled = lookup(components, min_ids, ["component"], "inner", salt_by="node")
    return labelled.selectExpr("node AS doc_id", "component_id")
