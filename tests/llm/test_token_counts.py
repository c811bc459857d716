import random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tallymill.llm.queries import token_totals
from tallymill.llm.token_counts import TokenCounter, count_tokens
from tallymill.sources.stored_table import StoredTable
from tests.llm.support import (
    documents,
    generate_prose,
    count_shuffled_rows,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import Tables, assert_same_rows, written_frames


def reference_token_counts(vocab_name: str, docs: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in docs]
    if vocab_name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary(vocab_name)
        ).encode(texts)
    else:
        encoded = tokenizers.Tokenizer.from_file(vocabulary(vocab_name)).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (doc_id, len(text.encode()), len(token_ids))
        for (doc_id, _), text, token_ids in zip(docs, texts, encoded)
    ]


def test_tokenizers_share_cache_and_match_reference_counts(scattered, tmp_path):
    rng = random.Random(0)
    fragments = [" ", " ", "  ", "\n", "\t", "\xa0", "\u3000", "\x85"]
    fragments += ["the", "'s", "é", "я", "星", "1", "!", "<|endoftext|>"]
    texts = [None, "", "", "same", "same", generate_prose(1, 40_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    docs = [(i % 90 or None, text) for i, text in enumerate(texts)]
    docs_df = with_conflicting_columns(documents(scattered, docs))
    cache = StoredTable(scattered, tmp_path)
    for vocab_name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        assert_same_rows(
            count_tokens(docs_df, TokenCounter(vocabulary(vocab_name)), cache),
            reference_token_counts(vocab_name, docs),
        )
    assert cache.read().count() == 3 * len({text or "" for text in texts})


def test_tokenizes_only_distinct_cache_misses(spark, tmp_path):
    counter = TokenCounter(vocabulary("byte_bpe_50k.json"))
    cache = StoredTable(spark, tmp_path)
    assert count_tokens(documents(spark, []), counter, cache).count() == 0
    count_tokens(documents(spark, [(1, "one")]), counter, cache)
    # Overwrite the cached count with a sentinel value to detect cache hits.
    cache.replace(cache.read().withColumn("n_tokens", F.lit(99).cast("bigint")))
    docs_df = documents(spark, [(1, "one"), (2, "a b"), (3, "a b")])
    for _ in range(2):
        assert_same_rows(
            count_tokens(docs_df, counter, cache), [(1, 3, 99), (2, 3, 2), (3, 3, 2)]
        )
        assert (cache.read().count(), len(cache.live_versions())) == (2, 2)


def test_warm_cache_shuffles_few_rows_beyond_cache_misses(scattered, tmp_path):
    counter = TokenCounter(vocabulary("byte_bpe_50k.json"))
    cache = StoredTable(scattered, tmp_path)
    docs = [(doc_id, generate_prose(doc_id, 5)) for doc_id in range(2000)]
    count_tokens(documents(scattered, docs[20:]), counter, cache)
    with written_frames() as written:
        counts_df = count_tokens(documents(scattered, docs), counter, cache)
    assert_same_rows(counts_df, reference_token_counts("byte_bpe_50k.json", docs))
    [tokenized_df] = [
        df for dfs in written.values() for df in dfs if "n_tokens" in df.columns
    ]
    assert 20 <= count_shuffled_rows(tokenized_df) < 60


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="vocabulary"):
        TokenCounter(vocabulary("byte_bpe_50k.tiktoken"))


def test_query_matches_reference_counts(spark, given_dir):
    expected = reference_token_counts(
        "byte_bpe_50k.json",
        [(doc.doc_id, doc.text) for doc in Tables(given_dir).documents],
    )
    assert_same_rows(
        token_totals(spark, given_dir), [(*row, row[-1] > 1024) for row in expected]
    )
