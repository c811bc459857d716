"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only DataFrame operations.

Each benchmark item is split into sliding *windows* of words, and each window into three-word *shingles*. A
document can contain a window only if it has all of the window's shingles. For full containment the prefix filter
needs just one shingle, so each window is indexed by the shingle that is rarest in the corpus:

1. A first pass over the corpus counts occurrences of the benchmark's shingles.
2. A second pass joins the corpus shingles to the window index.
3. Each match determines the window's start position. Matches where it would not fit in the document are dropped.
4. The remaining candidates are verified by comparing the document's words with the window's.

In both passes a bounded-size Bloom filter discards nearly all shingles map-side, so shuffle volume scales with
the amount of contamination rather than the size of the corpus.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.llm.bloom import BlockedBloomFilter, bloom_anti_join
from tallymill.llm.rows import (
    packed,
    text_or_empty,
    text_variant_hash,
    unpack_with_results,
)
from tallymill.operators.joins import lookup, lookup_exploded
from tallymill.sources.scratch import materialize

WINDOW_WORDS = 10
_SHINGLE_WORDS = 3
_DOC_KEY = ["doc_id", "variant"]

# The Bloom filter is probed at every word of the corpus, so its false positive rate must be far below 0.1%.
_BITS_PER_SHINGLE = 64

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the items (``item_id``, ``text``) of a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores case for A to Z only.
    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. The result has
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``spans`` (contiguous runs of those
    words, with zero-based ``start`` and exclusive ``end``), the sorted ``item_ids`` and ``contaminated``.

    Text is never truncated; null or empty text has no words in either input. An item with a null ID still matches
    but is omitted from ``item_ids``. Duplicate items count once. Rows with a duplicate or null ``doc_id`` are each
    evaluated on their own text. Either input may be empty, and other columns are ignored.
    """
    word_counts, hits = _search_corpus(docs, benchmark, window_words)
    joined_df = lookup(word_counts, hits, _DOC_KEY, nulls_match=True)
    return joined_df.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_contamination` would flag, leaving the rest unchanged."""
    _, hits = _search_corpus(docs, benchmark, window_words)
    packed_df = packed(docs, doc_id=F.col("doc_id"), variant=text_variant_hash())
    return unpack_with_results(bloom_anti_join(packed_df, hits.select(*_DOC_KEY)))


def _tokenize() -> Column:
    """Split text into words. Using ``translate`` and splitting on spaces is several times faster than a regex class."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(
        text_or_empty(), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def _search_corpus(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count (``n_words``) of every row and the result of `_find_hits`."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    windows = _build_benchmark_windows(benchmark, window_words)
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        _SHINGLE_WORDS
    ]
    tokenized_df = with_computed(
        docs.select("doc_id", text_variant_hash(), "text"), "words", _tokenize()
    ).drop("text")
    corpus_shingles = _explode_shingles(
        tokenized_df.withColumn("width", F.explode(F.lit(widths)))
    )
    index = _build_prefix_index(windows, corpus_shingles)
    is_first = (corpus_shingles.width == widths[0]) & (
        F.coalesce("position", F.lit(0)) == 0
    )
    positions = _find_candidate_positions(
        corpus_shingles.withColumn("is_first", is_first), index, window_words
    )
    return positions.where("is_first").select(*_DOC_KEY, "n_words"), _find_hits(
        positions.where("is_suspect"), index
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's ``words``, the ``item_ids`` that contain it and its shingle ``width``."""
    items = with_computed(
        benchmark.select("item_id", "text"), "words", _tokenize()
    ).where("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    slices = F.transform(starts, lambda start: F.slice("words", start, window_words))
    windows = items.select("item_id", F.explode(slices).alias("words"))
    windows = windows.groupBy("words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return materialize(
        windows.withColumn("width", F.least(F.size("words"), F.lit(_SHINGLE_WORDS))),
        "windows",
    )


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Emit one row per ``width`` consecutive ``words``, with a zero-based ``position`` and a ``shingle`` hash.

    A text with fewer words yields one row with a null position. Spark's generated code shares the ``words``
    array across a text's exploded rows, so it must be dropped before any shuffle or write.
    """
    last_start = F.size("words") - F.col("width")
    exploded_df = df.withColumn(
        "position",
        F.explode_outer(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
    )
    tokens = (
        F.when(exploded_df.width > i, F.get("words", exploded_df.position + i))
        for i in range(_SHINGLE_WORDS)
    )
    return exploded_df.withColumn("shingle", F.xxhash64(*tokens))


def _build_prefix_index(windows: DataFrame, corpus_shingles: DataFrame) -> DataFrame:
    """Index each window by its rarest ``shingle``; ``before`` is that shingle's word offset within the window."""
    shingles = _explode_shingles(windows)
    bloom = BlockedBloomFilter.of(
        shingles.select("shingle").distinct(), "shingle", _BITS_PER_SHINGLE
    )
    counts = materialize(
        bloom.possible_hits(corpus_shingles, "shingle").groupBy("shingle").count(),
        "rarity",
    )
    shingles_with_counts = lookup(
        shingles, counts, ["shingle"], salt_by="words"
    ).fillna({"count": 0})
    rarest = F.min(F.struct("count", "shingle", F.col("position").alias("before")))
    index = shingles_with_counts.groupBy("words", "item_ids").agg(
        rarest.alias("rarest")
    )
    # A window cannot match if any of its shingles is absent from the corpus.
    index = index.where("rarest.count > 0").selectExpr(
        "rarest.shingle",
        "rarest.before",
        "size(words) AS length",
        "words AS wording",
        "item_ids",
    )
    return materialize(index, "prefixes")


def _find_candidate_positions(
    corpus_shingles: DataFrame, index: DataFrame, window_words: int
) -> DataFrame:
    """Return positions whose shingle may be in the index, with ``nearby`` words, plus each document's first position.

    The first positions provide the word counts, which avoids tokenizing the corpus again.
    """
    positions = BlockedBloomFilter.of(index, "shingle", _BITS_PER_SHINGLE).with_flag(
        corpus_shingles, "shingle", "is_suspect"
    )
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    context_columns = {
        "n_words": F.size("words").cast("bigint"),
        "skipped": context_start,
        "nearby": F.when(
            positions.is_suspect,
            F.slice("words", context_start + 1, 2 * window_words - 1),
        ),
    }
    return materialize(
        positions.where("is_suspect OR is_first")
        .withColumns(context_columns)
        .drop("words"),
        "places",
    )


def _find_hits(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Verify candidates and materialize ``n_hit``, ``spans`` and ``item_ids`` for each contaminated document."""
    matches = lookup_exploded(
        candidates, index, ["shingle"], salt_by="doc_id"
    ).withColumn("start", F.expr("position - before"))
    in_bounds_matches = matches.where(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    verified_matches = in_bounds_matches.where(
        "slice(nearby, greatest(start - skipped, 0) + 1, length) = wording"
    )
    documents = verified_matches.groupBy(*_DOC_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("places"),
        F.collect_set("item_ids").alias("item_ids"),
    )
    covered_positions = F.transform(
        "places", lambda span: F.sequence(span.start, span.start + span["length"] - 1)
    )
    documents = with_computed(documents, "covered", _sorted_union(covered_positions))
    hits = documents.select(
        *_DOC_KEY,
        F.size("covered").alias("n_hit"),
        _consecutive_runs(F.col("covered")).alias("spans"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )
    return materialize(hits, "hits")


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _consecutive_runs(positions: Column) -> Column:
    """Collapse consecutive integers in a sorted array into ranges with a ``start`` and an exclusive ``end``."""
    run_starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
