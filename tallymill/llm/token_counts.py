"""Token counting with a persistent cache keyed by tokenizer version and content hash.

The cache is a stored table of hashes and counts. Each run hashes its texts, joins the hashes to the cache,
tokenizes one text per missing hash, and appends the new counts. A Bloom filter of the cache misses drops the
other texts before the shuffle, so the amount of text shuffled is proportional to the uncached data.
"""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.rows import text_or_empty
from tallymill.llm.texts import map_texts, segment_sums, iter_text_slices
from tallymill.operators.joins import lookup
from tallymill.sources.literals import create_literal_df
from tallymill.sources.scratch import materialize
from tallymill.sources.stored_table import StoredTable

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"

# Larger slices deduplicate words better. Encoding uses smaller slices because the tokenizer output is large.
_WORD_SLICE_BYTES = 2**24
_ENCODE_SLICE_BYTES = 2**20

_Tokenizer = tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor


class TokenCounter:
    """Count tokens using a vocabulary file, loaded with tokenizers (.json) or sentencepiece (.model).

    Special tokens, truncation and padding are disabled. ``version`` is a hash of the file and the library version.
    """

    def __init__(self, path: str):
        vocabulary = Path(path).read_bytes()
        if Path(path).suffix == ".json":
            library = tokenizers
            self._by_word = _splits_before_spaces(json.loads(vocabulary))
            self._tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        elif Path(path).suffix == ".model":
            library, self._by_word = sentencepiece, False
            self._tokenizer = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary
            )
        else:
            raise ValueError(f"not a .json or .model vocabulary: {path}")
        self.version = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + vocabulary
        ).hexdigest()

    def column(self, spark: SparkSession) -> Column:
        """Return the token count of ``text``. The tokenizer is broadcast, so executors do not need its file."""
        broadcast_tokenizer = spark.sparkContext.broadcast(self._tokenizer)
        count_fn = _lengths_by_word if self._by_word else _lengths

        def count_batch(texts: pa.Array) -> pa.Array:
            # Disable tokenizer threads because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            return pa.array(count_fn(broadcast_tokenizer.value, texts))

        return map_texts(count_batch, "bigint", slice_bytes=_WORD_SLICE_BYTES)


def count_tokens(
    docs: DataFrame, counter: TokenCounter, cache: StoredTable
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size) and ``n_tokens`` for the full text of each row in ``docs``.

    Text is normalised only as the tokenizer requires: null becomes an empty string (zero tokens) and invalid
    UTF-8 is repaired. IDs do not affect the counts and may be null or duplicated. Other columns are ignored,
    and empty input gives empty output. One cache can be shared across tokenizers and corpora. It is updated only
    after all cache misses are counted, so a failed run is safe to retry.
    """
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    texts = with_computed(texts, "content", F.unhex(F.sha2("text", 256)))
    digests = materialize(
        texts.selectExpr("doc_id", "bigint(octet_length(text)) AS n_bytes", "content"),
        "digests",
    )

    def read_cache() -> DataFrame:
        cache_df = (
            cache.read()
            if cache.exists()
            else create_literal_df(docs.sparkSession, [], CACHE_SCHEMA)
        )
        return cache_df.where(cache_df.tokenizer == counter.version).select(
            "content", "n_tokens"
        )

    misses = materialize(
        digests.select("content").distinct().join(read_cache(), "content", "left_anti"),
        "misses",
    )
    if not misses.isEmpty():
        candidates = BlockedBloomFilter.of(misses, "content").possible_hits(
            texts, "content"
        )
        # Duplicates are dropped map-side before the shuffle, and the join reuses that shuffle.
        deduplicated = candidates.select("content", "text").dropDuplicates(["content"])
        uncached = deduplicated.join(misses, "content", "left_semi").withColumn(
            "tokenizer", F.lit(counter.version)
        )
        cache.append(
            uncached.select(
                "tokenizer",
                "content",
                counter.column(docs.sparkSession).alias("n_tokens"),
            )
        )
    return lookup(digests, read_cache(), ["content"], "inner", salt_by="doc_id").drop(
        "content"
    )


def _lengths(tokenizer: _Tokenizer, texts: pa.Array) -> np.ndarray:
    token_counts = []
    for text_slice in iter_text_slices(texts, _ENCODE_SLICE_BYTES):
        if isinstance(tokenizer, tokenizers.Tokenizer):
            token_counts += map(
                len,
                tokenizer.encode_batch_fast(
                    text_slice.to_pylist(), add_special_tokens=False
                ),
            )
        else:
            token_counts += map(
                len, tokenizer.encode(text_slice.to_pylist(), num_threads=1)
            )
    return np.array(token_counts, np.int32)


def _lengths_by_word(tokenizer: _Tokenizer, texts: pa.Array) -> np.ndarray:
    """Count tokens by encoding each distinct word once. Requires a tokenizer that never merges across words."""
    words, offsets = _pretokenize(texts)
    encoded = words.dictionary_encode()
    return segment_sums(
        _lengths(tokenizer, encoded.dictionary)[encoded.indices.to_numpy()], offsets
    )


def _splits_before_spaces(config: dict) -> bool:
    """Return whether a space after non-whitespace always starts a new token, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space known to follow non-whitespace. Return the words and each text's offset into them."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    _, offset_buffer, data_buffer = texts.buffers()
    text_starts = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_starts[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    # Known non-whitespace characters: printable ASCII and the two-byte characters from U+00C0 onwards.
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= data == 0x20
    is_boundary[text_starts] = True
    word_starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), data_buffer
    )
    return words, np.searchsorted(word_starts, text_starts)
