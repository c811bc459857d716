"""Vectorized tokenization and text statistics on Arrow and NumPy arrays.

Texts are tokenized once and their words are dictionary-encoded. Patterns are then matched only against distinct
words, and everything else is integer arithmetic.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymill.llm.rows import text_or_empty

# Assumed per-row overhead on top of the text, so that slices of very short texts are also bounded.
_ROW_BYTES = 512


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
    slice_bytes: int = 2**21,
) -> Column:
    """Apply ``function`` to arrays of whole texts, treating null as empty and repairing invalid UTF-8.

    Each array contains at most ``slice_bytes`` plus one text, which bounds task memory.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = [
            function(chunk).cast(arrow_type)
            for chunk in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_to_slices, spark_type)(
        F.make_valid_utf8(text_or_empty(column))
    )


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    return (texts[rows] for rows in iter_row_slices(texts, slice_bytes))


def iter_row_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        :-1
    ]
    _, slice_starts = np.unique(byte_offsets // slice_bytes, return_index=True)
    return starmap(slice, pairwise([*slice_starts.tolist(), len(texts)]))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into non-empty batches of at most ``max_bytes`` plus one input batch."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= max_bytes:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (``left``, ``right``) pair as a zero-based code, in order of first occurrence."""
    pairs = left.astype(np.int64) << 32 | right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def is_first(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code, given codes ordered as by `factorize_pairs`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, split on ASCII whitespace.

    Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. Methods return one value per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    def count(self) -> np.ndarray:
        return np.diff(self.offsets)

    def characters(self) -> np.ndarray:
        return self._total(pc.utf8_length(self.vocabulary))

    def matching(self, pattern: str) -> np.ndarray:
        """Count the words that contain a match of ``pattern``."""
        return self._total(pc.match_substring_regex(self.vocabulary, pattern))

    def occurrences(self, pattern: str) -> np.ndarray:
        """Count all matches of ``pattern`` within words."""
        return self._total(pc.count_substring_regex(self.vocabulary, pattern))

    def distinct(self) -> np.ndarray:
        return segment_sums(
            is_first(factorize_pairs(offsets_to_segment_ids(self.offsets), self.codes)),
            self.offsets,
        )

    def stutters(self) -> np.ndarray:
        """Count the words that equal the preceding word."""
        repeats_previous = (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(offsets_to_segment_ids(self.offsets), prepend=-1) == 0
        )
        return segment_sums(repeats_previous, self.offsets)

    def in_repeated_windows(self, window_words: int) -> np.ndarray:
        """Count the words covered by a window of ``window_words`` words that occurs more than once in their text."""
        text_ids = offsets_to_segment_ids(self.offsets)
        starts = np.flatnonzero(
            np.arange(len(text_ids)) + window_words <= self.offsets[text_ids + 1]
        )
        window_codes = text_ids[starts]
        for step in range(window_words):
            window_codes = factorize_pairs(window_codes, self.codes[starts + step])
            is_repeated = np.bincount(window_codes)[window_codes] > 1
            starts = starts[is_repeated]
            window_codes = window_codes[is_repeated]
        covered = np.zeros(len(text_ids), bool)
        covered[starts[:, None] + np.arange(window_words)] = True
        return segment_sums(covered, self.offsets)

    def _total(self, vocabulary_values: pa.Array) -> np.ndarray:
        return segment_sums(np.asarray(vocabulary_values)[self.codes], self.offsets)


@dataclass(frozen=True)
class Lines:
    """A batch of texts split on line feeds. Text ``i`` consists of lines ``offsets[i]:offsets[i + 1]``."""

    texts: pa.Array
    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        lines = pc.split_pattern(texts, "\n")
        return cls(lines.values, Words.of(lines.values), lines.offsets.to_numpy())

    def words_by_text(self) -> Words:
        return Words(
            self.words.vocabulary, self.words.codes, self.words.offsets[self.offsets]
        )

    def is_repeat(self) -> np.ndarray:
        """Return a mask of the non-blank lines that duplicate an earlier line in the same text."""
        codes = factorize_pairs(
            offsets_to_segment_ids(self.offsets),
            self.texts.dictionary_encode().indices.to_numpy(),
        )
        return ~is_first(codes) & (self.words.count() > 0)

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        return segment_sums(line_values, self.offsets)
