"""BM25 top-k retrieval for a table of queries, using impact-ordered posting lists with early termination.

The corpus is sharded by document, so a frequent term's postings are spread across all tasks and no text or posting
is shuffled. Within a shard, each posting list is sorted by impact and the top documents are found with the
no-random-access (NRA) algorithm (Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001). All
shards use global corpus statistics and integer scores, so merging their top documents gives the exact ranking.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.rows import text_or_empty
from tallymill.llm.texts import (
    coalesce_batches,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
    make_struct_array,
)
from tallymill.sources.scratch import materialize

# Bytes of query text to broadcast and process in a single pass over the corpus.
QUERY_BLOCK_BYTES = 2**22
# Bytes of a task's term counts to search as one shard (about two million postings).
SHARD_BYTES = 2**24

_TERM_COUNTS_SCHEMA = "n_terms bigint, terms array<int>, counts array<int>"
_QUERY_ROW_BYTES = 64
_MERGE_GROUPS = 256
_INITIAL_READ_SIZE = 32

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class BM25:
    """Integer BM25 scoring, with ``k1`` in tenths and ``b`` in hundredths.

    Let N be the number of documents with at least one term, and L their total number of terms. A term with document
    frequency df has weight floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has length norm
    m = 100 - b + b n N div L, and a term with frequency tf in it has impact 10^9 tf div (1000 tf + k1 m). The score
    is the sum of weight times impact over the query terms, including repeated terms.
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100")

    def weights(self, n_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def norm(self, n_docs: int, n_terms: int) -> str:
        return f"{100 - self.b} + ({self.b * n_docs}L * n_terms) div {max(n_terms, 1)}L"

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1 * norms)


class ImpactLists(NamedTuple):
    """Inverted index with the postings of term ``t`` at ``offsets[t]:offsets[t + 1]``, by descending impact."""

    n_docs: int
    offsets: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(
        cls,
        n_docs: int,
        n_terms: int,
        docs: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> "ImpactLists":
        order = np.argsort((terms << 32) - impacts)
        return cls(
            n_docs,
            sizes_to_offsets(np.bincount(terms, minlength=n_terms)),
            docs[order],
            impacts[order],
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, top: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ``top`` documents with a positive score, their exact scores, and the number of postings read.

        A document's lower bound is the score accumulated so far. Its upper bound adds the next weighted impact of
        every list in which it has not been seen. It is pruned once ``top`` others are guaranteed to outrank it,
        with ties going to the lower index. Lists are read in growing batches until every candidate's bounds meet.
        """
        cursors = self.offsets[terms]
        ends = self.offsets[terms + 1]
        lower = np.zeros(self.n_docs, np.int64)
        is_candidate = np.ones(self.n_docs, bool)
        seen_docs = seen_lists = candidates = np.zeros(0, np.int64)
        unresolved = (cursors < ends) & (weights > 0)
        read_size = _INITIAL_READ_SIZE
        n_read = 0
        while unresolved.any():
            sizes = np.minimum(ends - cursors, read_size) * unresolved
            postings = ranges(cursors, sizes)
            list_ids = np.repeat(np.arange(len(terms)), sizes)
            cursors = cursors + sizes
            read_size = read_size * 3
            n_read = n_read + len(postings)
            posting_mask = is_candidate[self.docs[postings]]
            postings = postings[posting_mask]
            list_ids = list_ids[posting_mask]
            np.add.at(
                lower, self.docs[postings], weights[list_ids] * self.impacts[postings]
            )
            seen_docs = np.append(seen_docs, self.docs[postings])
            seen_lists = np.append(seen_lists, list_ids)

            next_scores = (
                weights * self.impacts.take(cursors, mode="clip") * (cursors < ends)
            )
            upper = lower + next_scores.sum()
            np.subtract.at(upper, seen_docs, next_scores[seen_lists])
            is_candidate &= upper > 0
            if np.count_nonzero(is_candidate) > top:
                cutoff = np.partition(lower[is_candidate], -top)[-top]
                kth_doc = np.flatnonzero(is_candidate & (lower == cutoff))[
                    top - 1 - np.count_nonzero(lower > cutoff)
                ]
                is_candidate &= upper >= cutoff
                is_candidate[kth_doc + 1 :] &= upper[kth_doc + 1 :] > cutoff

            candidates = np.flatnonzero(is_candidate)
            seen_mask = is_candidate[seen_docs]
            seen_docs = seen_docs[seen_mask]
            seen_lists = seen_lists[seen_mask]
            unresolved = (next_scores > 0) & (
                np.bincount(seen_lists, minlength=len(terms)) < len(candidates)
            )
        return candidates, lower[candidates], n_read


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    scoring: BM25 = BM25(),
    *,
    query_block_bytes: int = QUERY_BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``top`` documents (``rank``, ``doc_id``, ``score``) per ``item_id`` and ``text`` in ``queries``.

    The full text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Ranks start at 1. Ties are broken by ascending ``doc_id``, nulls last, and documents scoring 0 are omitted.

    Null or empty text has no terms: such documents are excluded from the corpus statistics, and such queries return
    no results. Every row of ``docs`` counts as a document, including duplicates. Queries are deduplicated, and
    different texts with the same or a null ``item_id`` are ranked separately. Either input may be empty, and other
    columns are ignored. ``query_block_bytes`` and ``shard_bytes`` bound driver and task memory and do not affect
    the result.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    items = queries.select(
        "item_id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    items = materialize(
        items.withColumn("query", F.monotonically_increasing_id()), "queries"
    )
    n_blocks = (
        items.agg(F.sum(F.octet_length("text") + _QUERY_ROW_BYTES)).first()[0] or 0
    ) // query_block_bytes + 1
    blocks = (
        items.where(F.pmod(F.xxhash64("query"), n_blocks) == block).drop("item_id")
        for block in range(n_blocks)
    )
    block_results = (
        _top_docs_per_shard(docs, block.toArrow(), top, scoring, shard_bytes)
        for block in blocks
    )

    # Merge in two stages so that no single task receives a query's top documents from every shard.
    ranked = reduce(DataFrame.union, block_results).withColumn(
        "group", F.pmod(F.hash("doc_id"), _MERGE_GROUPS)
    )
    for partition_keys in (["query", "group"], ["query"]):
        window = Window.partitionBy(*partition_keys).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked = ranked.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top
        )
    return ranked.join(items.drop("text"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _top_docs_per_shard(
    docs: DataFrame, block: pa.Table, top: int, scoring: BM25, shard_bytes: int
) -> DataFrame:
    """Return each shard's top documents for every ``query`` in a query block."""
    sc = docs.sparkSession.sparkContext
    texts = block["text"].combine_chunks()
    vocabulary = _tokenize(texts).flatten().unique()
    vocabulary = vocabulary.filter(pc.not_equal(vocabulary, ""))
    broadcast_vocabulary = sc.broadcast(vocabulary)
    counts = map_texts(
        lambda batch: _count_terms(batch, broadcast_vocabulary.value),
        _TERM_COUNTS_SCHEMA,
    )
    doc_terms = materialize(
        docs.select("doc_id", counts.alias("counted")).select("doc_id", "counted.*"),
        "term-counts",
    )
    broadcast_vocabulary.destroy()

    n_docs, n_terms = doc_terms.selectExpr(
        "count_if(n_terms > 0)", "nvl(sum(n_terms), 0)"
    ).first()
    doc_freqs = (
        doc_terms.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(len(vocabulary), np.int64)
    weights[doc_freqs["term"].to_numpy()] = scoring.weights(
        n_docs, doc_freqs["count"].to_numpy()
    )
    broadcast_queries = sc.broadcast(
        (block["query"].to_pylist(), _count_terms(texts, vocabulary), weights)
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in coalesce_batches(batches, shard_bytes):
            yield _search_shard(
                shard.sort_by("doc_id"), *broadcast_queries.value, top, scoring
            )

    matching_docs = doc_terms.where("size(terms) > 0")
    shards = matching_docs.selectExpr(
        "doc_id", "terms", "counts", f"{scoring.norm(n_docs, n_terms)} AS norm"
    )
    schema = doc_terms.select("doc_id").schema.add("query", "long").add("score", "long")
    top_docs = materialize(shards.mapInArrow(search_shards, schema), "winners")
    broadcast_queries.destroy()
    return top_docs


def _search_shard(
    shard: pa.RecordBatch,
    query_ids: list[int],
    queries: pa.StructArray,
    weights: np.ndarray,
    top: int,
    scoring: BM25,
) -> pa.RecordBatch:
    docs = pc.list_parent_indices(shard["terms"]).to_numpy()
    terms, counts = (
        shard[name].flatten().to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    impacts = scoring.impacts(counts, shard["norm"].to_numpy()[docs])
    index = ImpactLists.of(len(shard), len(weights), docs, terms, impacts)

    def run_query(query: pa.StructScalar) -> tuple:
        query_terms, query_counts = (
            query[name].values.to_numpy() for name in ("terms", "counts")
        )
        return index.best(query_terms, weights[query_terms] * query_counts, top)

    top_docs, scores, _ = zip(*map(run_query, queries))
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(np.concatenate(top_docs)),
            "query": np.repeat(query_ids, list(map(len, top_docs))),
            "score": np.concatenate(scores),
        }
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into terms. A leading or trailing separator produces an empty token."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pc.ascii_split_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's total ``n_terms``, its in-vocabulary ``terms`` as indices, and their ``counts``."""
    tokens = _tokenize(texts)
    offsets = tokens.offsets.to_numpy()
    term_ids = pc.index_in(tokens.values, vocabulary).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (offsets_to_segment_ids(offsets) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    list_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return make_struct_array(
        n_terms=segment_sums(pc.binary_length(tokens.values).to_numpy() > 0, offsets),
        terms=pa.ListArray.from_arrays(list_offsets, pairs & 0xFFFFFFFF),
        counts=pa.ListArray.from_arrays(list_offsets, counts),
    )
