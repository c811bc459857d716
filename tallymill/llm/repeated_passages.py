"""Deduplicate passages across documents, keeping each one in the document with the smallest id.

A *window* is a fixed number of consecutive words. Most windows in a corpus are unique, and a count-min sketch
filters them out before the shuffle:

1. Each window is counted in the sketch under its *anchor*, the minimum hash of its n-grams, where n is a third of
   the window size. Equal windows have equal anchors, so the sketch never underestimates a window's document
   frequency. Adjacent windows usually share an anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so they
   are counted and looked up in *spans* of about eighteen windows (the ``stretches`` column).
2. A second pass groups the candidate duplicate windows by a 128-bit digest of their words. Each task first
   resolves the duplicates among its own documents. This limits skew: however frequent a window is, within or
   across texts, it is shuffled only once per batch of about 800,000 windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.arrow import map_rows_with_udf
from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.count_min import KEYS_PER_BLOCK, CountMinSketch
from tallymill.llm.rows import packed, text_variant_hash, unpack_with_results
from tallymill.llm.texts import (
    Words,
    coalesce_batches,
    is_first,
    map_texts,
    sizes_to_offsets,
    factorize_pairs,
    ranges,
    iter_row_slices,
    make_struct_array,
)
from tallymill.operators.joins import lookup
from tallymill.sources.scratch import materialize

WINDOW_WORDS = 50

_TEXT_KEY = ["doc_id", "variant"]
_SPANS_TYPE = "array<struct<anchor bigint, first int, size int>>"
_WINDOWS_SCHEMA = "doc_id bigint, variant bigint, high bigint, low bigint, is_settled boolean, starts array<int>"
_REMOVAL_RESULT_SCHEMA = "text binary, n_words bigint, n_removed bigint, removed_spans array<struct<first int, end int>>"
_SLICE_BYTES = 2**21
_PREAGGREGATION_BYTES = 2**25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    keys_per_block: int = KEYS_PER_BLOCK,
) -> DataFrame:
    """Remove from each row of ``docs`` the windows that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, not
    the deduplicated text. Each word is removed with its trailing whitespace, and the rest of ``text`` is unchanged.
    ``n_words`` is the original word count and ``n_removed`` the number of words removed. ``removed_spans`` lists
    them as zero-based word ranges from ``first`` (inclusive) to ``end`` (exclusive).

    Null text stays null and has no words. Texts shorter than a window, and passages repeated only within one text,
    are unchanged. Rows with the same integer ``doc_id`` are not deduplicated against each other, so duplicate rows
    produce identical output. Rows without one are excluded from matching. Empty input produces empty output.
    Other columns pass through unless a result column replaces them. ``keys_per_block`` trades sketch size against
    work in the second pass and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    rows = packed(
        docs, doc_id=F.col("doc_id").cast("bigint"), variant=text_variant_hash()
    )
    texts = rows.select(*_TEXT_KEY, "row.text").where("doc_id IS NOT NULL")
    candidates = find_candidate_spans(texts, window_words, keys_per_block)
    bloom = BlockedBloomFilter.of(candidates, "doc_id")
    candidate_texts = lookup(
        bloom.possible_hits(texts, "doc_id"), candidates, _TEXT_KEY, "inner"
    )
    duplicates = materialize(
        _find_duplicate_windows(candidate_texts, window_words), "later-windows"
    )

    annotated = lookup(bloom.possible_hits(rows, "doc_id"), duplicates, _TEXT_KEY)
    annotated = annotated.unionByName(
        bloom.sure_misses(rows, "doc_id"), allowMissingColumns=True
    )

    def deduplicate_text(text: bytes | None, starts: list[int] | None) -> tuple:
        return (
            _remove_windows(text, starts, window_words)
            if starts
            else (None, len((text or b"").split()), 0, [])
        )

    result = annotated.select(
        "row",
        map_rows_with_udf(
            deduplicate_text,
            _REMOVAL_RESULT_SCHEMA,
            F.col("row.text").cast("binary"),
            "starts",
        ).alias("cut"),
    )
    result = result.select("row", "cut.*").withColumn(
        "text", F.coalesce(F.col("text").cast("string"), "row.text")
    )
    return unpack_with_results(result, "text", "n_words", "n_removed", "removed_spans")


def find_candidate_spans(
    texts: DataFrame, window_words: int, keys_per_block: int = KEYS_PER_BLOCK
) -> DataFrame:
    """Return the window spans (``stretches``) that may occur in other texts, per ``doc_id`` and ``variant``.

    Texts with no candidate spans are omitted.
    """
    spans = map_texts(
        partial(_compute_anchor_spans, window_words=window_words), _SPANS_TYPE
    )
    text_spans = materialize(
        texts.select(*_TEXT_KEY, spans.alias("stretches")), "anchors"
    )
    n_spans = text_spans.agg(F.sum(F.size("stretches.size"))).first()[0] or 0
    anchors = text_spans.select(
        F.explode(F.array_distinct("stretches.anchor")).alias("anchor")
    )
    sketch = CountMinSketch.of(anchors, "anchor", n_spans, keys_per_block)
    repeated = sketch.repeated(
        text_spans.select(*_TEXT_KEY, F.inline("stretches")), "anchor", salt_by="doc_id"
    )
    candidates = repeated.groupBy(*_TEXT_KEY).agg(
        F.collect_set(F.struct("first", "size")).alias("stretches")
    )
    return materialize(candidates, "suspects")


def _compute_anchor_spans(texts: pa.Array, window_words: int) -> pa.Array:
    """Return each text's spans of consecutive windows sharing an ``anchor``, as ``first`` window and ``size``."""
    words = Words.of(texts)
    anchor_words = max(window_words // 3, 1)
    vocabulary_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
    )[words.codes]
    min_hashes = word_hashes.copy()
    for step in range(1, anchor_words):
        min_hashes[:-step] *= _HASH_MULTIPLIER
        min_hashes[:-step] += word_hashes[step:]
    covered = 1
    ngrams_per_window = window_words - anchor_words + 1
    while step := min(covered, ngrams_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    n_windows = np.maximum(words.count() - window_words + 1, 0)
    anchors = min_hashes[ranges(words.offsets[:-1], n_windows)]
    positions = ranges(np.zeros_like(n_windows), n_windows)
    starts = np.flatnonzero((positions == 0) | (anchors != np.roll(anchors, 1)))
    spans = make_struct_array(
        anchor=anchors[starts].view(np.int64),
        first=positions[starts],
        size=np.diff(starts, append=len(anchors)),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, sizes_to_offsets(n_windows)), spans
    )


def _find_duplicate_windows(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return, per text with duplicates, the ``starts`` of windows also found in a document with a smaller id."""
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    hashed = hash_candidate_windows(candidates, window_words).withColumn(
        "earliest", min_doc_id
    )
    duplicates = hashed.where("is_settled OR doc_id > earliest").withColumn(
        "start", F.explode("starts")
    )
    return duplicates.groupBy(*_TEXT_KEY).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )


def hash_candidate_windows(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return one row per text and distinct window in its ``stretches``, with the window's positions in ``starts``.

    ``high`` and ``low`` are the two halves of the window's digest. Windows that a task finds locally in a document
    with a smaller id need no digest, and are collapsed into one row per text, flagged ``is_settled``.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_row_slices(batch["text"], _SLICE_BYTES)
        )
        return map(
            _preaggregate_windows,
            coalesce_batches(
                (_hash_windows(chunk, window_words) for chunk in chunks),
                _PREAGGREGATION_BYTES,
            ),
        )

    return candidates.mapInArrow(hash_partition, _WINDOWS_SCHEMA)


def _hash_windows(candidates: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(candidates["text"]))
    _, byte_offsets, data = pc.binary_join_element_wise(
        words.values.cast(pa.binary()), b"", b" "
    ).buffers()
    byte_offsets, data = np.frombuffer(byte_offsets, np.int32), data.to_pybytes()

    span_starts, sizes = (
        field.to_numpy() for field in candidates["stretches"].flatten().flatten()
    )
    rows = np.repeat(pc.list_parent_indices(candidates["stretches"]), sizes)
    starts = ranges(span_starts, sizes)
    first_words = words.offsets.to_numpy()[rows] + starts
    byte_ranges = zip(
        byte_offsets[first_words].tolist(),
        byte_offsets[first_words + window_words].tolist(),
    )
    digests = np.frombuffer(
        b"".join(
            [xxhash.xxh3_128_digest(data[start:end]) for start, end in byte_ranges]
        ),
        np.int64,
    )
    key_columns = {name: candidates[name].take(rows) for name in _TEXT_KEY}
    return pa.record_batch(
        key_columns | {"start": starts, "high": digests[::2], "low": digests[1::2]}
    )


def _preaggregate_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate a batch of per-window rows into the output rows of `hash_candidate_windows`."""
    doc_ids, variants, starts, high, low = (
        column.to_numpy() for column in windows.columns
    )
    digest_codes = _factorize_pairs_64(high, low)
    min_doc_ids = np.full(len(doc_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, digest_codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[digest_codes]

    group_ids = factorize_pairs(
        _factorize_pairs_64(doc_ids, variants),
        np.where(is_duplicate, 0, digest_codes + 1),
    )
    pairs = np.sort(group_ids.astype(np.int64) << 32 | starts)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    starts = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(pairs >> 32)), pairs.astype(np.int32)
    )
    # Known duplicates use their text key in place of a digest, which spreads them across shuffle partitions.
    high = np.where(is_duplicate, variants, high)
    low = np.where(is_duplicate, doc_ids, low)
    columns = {
        "doc_id": doc_ids,
        "variant": variants,
        "high": high,
        "low": low,
        "is_settled": is_duplicate,
    }
    return (
        pa.record_batch(columns)
        .filter(is_first(group_ids))
        .append_column("starts", starts)
    )


def _factorize_pairs_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of 64-bit integers as dense codes, like `factorize_pairs`."""
    pairs = pa.Array.from_buffers(
        pa.binary(16), len(left), [None, pa.py_buffer(np.column_stack([left, right]))]
    )
    return pairs.dictionary_encode().indices.to_numpy()


def _remove_windows(text: bytes, starts: list[int], window_words: int) -> tuple:
    """Remove the windows at the ascending ``starts`` and return a tuple matching ``_REMOVAL_RESULT_SCHEMA``."""
    data = np.frombuffer(text, np.uint8)
    starts = np.array(starts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_offsets = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
    )
    has_gap = np.diff(starts) > window_words
    spans = np.column_stack(
        [
            starts[np.append(True, has_gap)],
            starts[np.append(has_gap, True)] + window_words,
        ]
    )
    boundaries = [0, *word_offsets[spans.ravel()], len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(word_offsets) - 1,
        int(np.diff(spans).sum()),
        list(map(tuple, spans.tolist())),
    )
