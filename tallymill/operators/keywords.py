"""Find all occurrences of many keywords in full texts, including overlapping and nested matches.

A rolling hash gives the hash of any substring in constant time. Only the distinct keyword lengths are probed,
using an exponential search over their ranks that first doubles and then halves its step: a keyword of the 13th
length is reached through its prefixes of the 1st, 2nd, 4th, 8th and 12th. These prefixes are stored in a Bloom
filter of bounded size, each with the next step to take. The probes needed to reach a keyword are therefore at most
twice the logarithm of the number of lengths, and a false positive adds probes but never causes a missed match.

The search is vectorized over positions and runs without shuffling the texts. Each task emits only the candidate
substrings that pass the filter, and a join against the keywords removes the false positives.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.operators.joins import lookup, hashable_row
from tallymill.operators.sizing import can_broadcast
from tallymill.sources.scratch import materialize

# Keyword bytes per Bloom filter. At this size, the filter takes 128 MiB of memory in every Python worker.
FILTER_KEYWORD_BYTES = 2**25
_FILTER_BYTES_PER_BYTE = 16
_MOST_SIZE_BITS = 27

# Per-task filters are merged in blocks of eight 64-bit words.
_WORD_COLUMNS = [f"word{index}" for index in range(8)]
_HASH_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)

# Small enough that the arrays for one chunk fit in a core's cache.
_SCAN_CHUNK_BYTES = 2**16
_MAX_SUBSTRING_BATCH_BYTES = 2**21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _KeywordBloomFilter(NamedTuple):
    """A Bloom filter of 16-bit ``cells``, with the distinct keyword byte lengths in ascending order as ``sizes``.

    A prefix sets its `_prefix_bit_mask` in a cell's low byte; a keyword sets its `_keyword_bit_masks` in the high byte.
    """

    sizes: np.ndarray
    cells: np.ndarray


class _RollingHash:
    """Polynomial rolling hash for substrings of up to ``max_length`` bytes."""

    def __init__(self, max_length: int):
        self._powers, self._inverses = (
            np.cumprod(np.append(np.uint64(1), np.full(max_length, factor, np.uint64)))
            for factor in (_HASH_MULTIPLIER, pow(int(_HASH_MULTIPLIER), -1, 2**64))
        )

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Return the hash of every prefix of ``data``, starting with the empty one."""
        sums = np.cumsum((data + np.uint64(1)) * self._inverses[: len(data)])
        return np.append(np.uint64(0), sums) * self._powers[: len(data) + 1]

    def cuts(
        self, prefix_hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        return (
            prefix_hashes.take(starts + sizes)
            - prefix_hashes.take(starts) * self._powers[sizes]
        )


def find_keywords(
    texts: DataFrame,
    column: str,
    keywords: DataFrame,
    filter_keyword_bytes: int = FILTER_KEYWORD_BYTES,
    *,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per match, with the other columns of ``texts``, the ``keyword`` and its ``start_index``.

    ``keywords`` has a single string column; duplicates count once, and null or empty keywords never match.
    Matching is literal, and the index is a zero-based code point offset. The texts are scanned once per
    ``filter_keyword_bytes`` of keywords, which by default is about four million words.

    If given, ``summarize`` receives one row per text and keyword, with a ``hits`` count instead of an index, and
    its output is returned. Its grouping columns must include ``keyword``: it runs before the join that removes
    false positives, so that only the aggregated rows are shuffled for that join.
    """
    keywords = keywords.toDF("keyword").where("keyword <> ''")
    size = F.octet_length("keyword")
    n_bytes, sizes = keywords.agg(
        F.sum(size), F.sort_array(F.collect_set(size))
    ).first()
    n_bytes, sizes = n_bytes or 1, np.array(sizes or [1])
    num_shards = math.ceil(n_bytes / filter_keyword_bytes)

    def find_shard_candidates(shard: int) -> DataFrame:
        in_shard = F.pmod(F.hash("keyword"), num_shards) == shard
        sc = texts.sparkSession.sparkContext
        # Broadcast a plain tuple: unlike a task, a broadcast does not ship this package's classes.
        broadcast = sc.broadcast(
            tuple(
                _build_bloom_filter(
                    keywords.where(in_shard), sizes, n_bytes // num_shards
                )
            )
        )
        # A false positive may be another shard's keyword, which would produce a duplicate match.
        candidates = _find_candidate_substrings(
            texts, column, broadcast, counted=summarize is not None
        ).where(in_shard)
        if summarize is not None:
            candidates = summarize(candidates)
        if num_shards > 1 or not can_broadcast(keywords):
            # Materialize so that only one filter is held at a time and hot key detection does not rescan the texts.
            candidates = materialize(candidates, "cuts")
            broadcast.destroy()
        return candidates

    candidates = reduce(DataFrame.union, map(find_shard_candidates, range(num_shards)))
    return lookup(
        candidates, keywords, ["keyword"], "left_semi", salt_by=hashable_row(candidates)
    )


def _find_candidate_substrings(
    texts: DataFrame, column: str, bloom_broadcast: Broadcast, counted: bool
) -> DataFrame:
    search_fn, value_col = (
        (_count_candidates, "hits") if counted else (_search_candidates, "start_index")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([column])
            for rows, substrings, values in search_fn(
                _KeywordBloomFilter(*bloom_broadcast.value), batch[column]
            ):
                result = passthrough.take(rows).append_column("keyword", substrings)
                yield result.append_column(value_col, pa.array(values, pa.int32()))

    schema = StructType(
        [
            *texts.drop(column).schema,
            *StructType.fromDDL(f"keyword binary, {value_col} int"),
        ]
    )
    return texts.mapInArrow(search_partition, schema).withColumn(
        "keyword", F.col("keyword").cast("string")
    )


def _build_bloom_filter(
    keywords: DataFrame, sizes: np.ndarray, n_bytes: int
) -> _KeywordBloomFilter:
    """Build a filter for about ``n_bytes`` of keywords, hashing on the executors and collecting only merged cells."""
    filter_bytes = 2 ** min(
        (n_bytes * _FILTER_BYTES_PER_BYTE + 1).bit_length(), _MOST_SIZE_BITS
    )
    shape = max(filter_bytes // _HASH_BLOCK_BYTES, 1), len(_WORD_COLUMNS)

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros(shape, np.int64)
        for batch in batches:
            for rows in np.array_split(
                np.arange(len(batch)), batch.nbytes // _MAX_SUBSTRING_BATCH_BYTES + 1
            ):
                _add_keywords(
                    _KeywordBloomFilter(sizes, blocks.reshape(-1).view(np.uint16)),
                    batch["keyword"].take(rows),
                )
        for offset in range(0, len(blocks), _SCAN_CHUNK_BYTES):
            nonzero_indices = offset + np.flatnonzero(
                blocks[offset : offset + _SCAN_CHUNK_BYTES].any(axis=1)
            )
            yield pa.record_batch(
                [nonzero_indices, *blocks[nonzero_indices].T], ["block", *_WORD_COLUMNS]
            )

    partial_df = keywords.mapInArrow(
        build_partial_filter,
        ", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS]),
    )
    merged_df = partial_df.groupBy("block").agg(
        *(F.bit_or(word).alias(word) for word in _WORD_COLUMNS)
    )
    blocks = np.zeros(shape, np.int64)
    for batch in merged_df.toArrow().to_batches():
        blocks[batch["block"].to_numpy()] = np.column_stack(
            [batch[word].to_numpy() for word in _WORD_COLUMNS]
        )
    return _KeywordBloomFilter(sizes, blocks.reshape(-1).view(np.uint16))


def _add_keywords(bloom: _KeywordBloomFilter, keywords: pa.Array) -> None:
    """Insert each keyword and the prefixes on its search path into the filter. Length ranks are one-based."""
    data, offsets = _get_bytes_and_offsets(keywords)
    hasher = _RollingHash(len(data))
    prefix_hashes = hasher.prefixes(data)
    starts = offsets[:-1]
    target_ranks = np.searchsorted(bloom.sizes, np.diff(offsets)) + 1
    ranks = np.ones_like(target_ranks)
    while len(starts):
        hashes = hasher.cuts(prefix_hashes, starts, bloom.sizes[ranks - 1])
        is_prefix = ranks < target_ranks
        for cell, mask in _keyword_bit_masks(bloom.cells, hashes[~is_prefix]):
            np.bitwise_or.at(bloom.cells, cell, mask)
        starts = starts[is_prefix]
        ranks = ranks[is_prefix]
        target_ranks = target_ranks[is_prefix]
        exponents = np.log2(np.minimum(ranks, target_ranks - ranks)).astype(np.int64)
        np.bitwise_or.at(
            bloom.cells,
            _cell(bloom.cells, hashes[is_prefix]),
            _prefix_bit_mask(exponents),
        )
        ranks = ranks + 2**exponents


def _search_candidates(
    bloom: _KeywordBloomFilter, texts: pa.Array
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield batches of (rows, substrings, start indices) for substrings that pass the filter and lie within one text."""
    data, offsets = _get_bytes_and_offsets(texts)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    text_char_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    char_counts = np.zeros(1, np.int64)
    # A chunk is at least as long as the lookahead that must be hashed past its end.
    chunk_size = max(_SCAN_CHUNK_BYTES, bloom.sizes[-1])
    window_size = min(chunk_size + bloom.sizes[-1], len(data))
    hasher = _RollingHash(window_size)
    for chunk_start in range(0, len(data) - bloom.sizes[0] + 1, chunk_size):
        char_counts = char_counts[-1] + np.cumsum(
            data[chunk_start : chunk_start + chunk_size] & 0xC0 != 0x80
        )
        starts, sizes = map(
            np.concatenate,
            zip(
                *_probe_bloom_filter(
                    bloom,
                    hasher,
                    data[chunk_start : chunk_start + window_size],
                    chunk_size,
                )
            ),
        )
        rows = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
        in_bounds = np.flatnonzero(chunk_start + starts + sizes <= offsets[rows + 1])
        for batch in np.array_split(
            in_bounds, sizes[in_bounds].sum() // _MAX_SUBSTRING_BATCH_BYTES + 1
        ):
            start_indices = (
                char_counts[starts[batch]] - 1 - text_char_offsets[rows[batch]]
            )
            yield rows[batch], _extract_substrings(
                data, chunk_start + starts[batch], sizes[batch]
            ), start_indices


def _count_candidates(
    bloom: _KeywordBloomFilter, texts: pa.Array
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Aggregate `_search_candidates` by text and substring, yielding batches of (rows, substrings, counts)."""

    def sum_hits(candidates: pa.Table) -> pa.Table:
        sums = candidates.group_by(["row", "cut"], use_threads=False).aggregate(
            [("hits", "sum")]
        )
        return sums.select(["row", "cut", "hits_sum"]).rename_columns(
            candidates.column_names
        )

    # A text's candidates may span several batches, so buffer the counts for a few texts until their search ends.
    texts_per_slice = max(
        len(texts) * _MAX_SUBSTRING_BATCH_BYTES // (texts.nbytes + 1), 1
    )
    for offset in range(0, len(texts), texts_per_slice):
        partial_counts = [
            sum_hits(
                pa.table(
                    {
                        "row": offset + rows,
                        "cut": substrings,
                        "hits": np.ones_like(rows),
                    }
                )
            )
            for rows, substrings, _ in _search_candidates(
                bloom, texts.slice(offset, texts_per_slice)
            )
        ]
        if partial_counts:
            for batch in sum_hits(pa.concat_tables(partial_counts)).to_batches():
                yield batch["row"].to_numpy(), batch["cut"], batch["hits"].to_numpy()


def _probe_bloom_filter(
    bloom: _KeywordBloomFilter, hasher: _RollingHash, data: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each search step, yield the starts and sizes of candidates that begin in the first ``chunk_size`` bytes."""
    prefix_hashes = hasher.prefixes(data)
    stack = [(1, np.arange(min(chunk_size, len(data))))]
    while stack:
        rank, starts = stack.pop()
        size = bloom.sizes[rank - 1]
        if not len(
            starts := starts[: np.searchsorted(starts, len(data) - size, side="right")]
        ):
            continue
        hashes = hasher.cuts(prefix_hashes, starts, size)
        flags = bloom.cells.take(_cell(bloom.cells, hashes))
        flagged = np.flatnonzero(flags > 0xFF)
        first_hit, second_hit = (
            bloom.cells.take(cell) & mask > 0
            for cell, mask in _keyword_bit_masks(bloom.cells, hashes.take(flagged))
        )
        candidate_starts = starts.take(flagged[first_hit & second_hit])
        yield candidate_starts, np.full(len(candidate_starts), size)
        # Steps double as long as the rank is a power of two. After any other step, only smaller ones follow.
        for exponent in range((rank & -rank).bit_length() - (rank.bit_count() > 1)):
            if rank + 2**exponent <= len(bloom.sizes):
                stack.append(
                    (
                        rank + 2**exponent,
                        starts.take(
                            np.flatnonzero(flags & _prefix_bit_mask(exponent) > 0)
                        ),
                    )
                )


def _prefix_bit_mask(exponent: np.ndarray | int) -> np.ndarray:
    return np.uint16(1 << exponent % 8)


def _cell(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(cells).bit_length())).view(np.int64)


def _keyword_bit_masks(
    cells: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield two (cell index, high-byte bit mask) pairs per keyword: one from its hash and one from a rehash."""
    for probe_hashes in (hashes, (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER):
        yield _cell(cells, probe_hashes), np.uint16(0x100) << (
            probe_hashes >> np.uint64(28)
        ).astype(np.uint16) % 8


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, and each text's start offset followed by the final end offset."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_string())]).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    content = data.take(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    )
