"""Run a table of free-text searches against an inverted index, avoiding a cross join of rows and searches.

A search reads only the postings of its rarest word. Each posting carries a 64-bit signature of all the words
in its row, which filters out most rows missing another search word before the shuffle. The remaining
candidates are verified against their actual words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import require_columns
from tallymill.functions.text import contains_all, words
from tallymill.operators.joins import lookup, lookup_exploded
from tallymill.sources.scratch import materialize

_SIGNATURE_EXPR = "aggregate(words, 0L, (bits, word) -> bits | shiftleft(1L, hash(word) & 63)) AS signature"


@dataclass(frozen=True)
class WordIndex:
    """An index of materialized ``entries`` (each row with an ID and its words) and word ``frequencies``."""

    entries: DataFrame
    frequencies: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "WordIndex":
        """Index ``df`` by the `words` in ``columns``, which are cast to strings. Nulls contribute no words."""
        require_columns(df, columns, absent=["search_text", "total"])
        text = F.concat_ws(" ", *(F.col(name).cast("string") for name in columns))
        entry_id = F.monotonically_increasing_id().alias("entry")
        entries = df.select(
            entry_id, F.struct("*").alias("row"), _sorted_distinct_words(text)
        )
        entries = materialize(entries.selectExpr("*", _SIGNATURE_EXPR), "entries")
        frequencies = (
            entries.select(F.explode("words").alias("word")).groupBy("word").count()
        )
        return cls(entries, materialize(frequencies, "frequencies"))

    def search(self, searches: DataFrame) -> DataFrame:
        """Return the rows containing all words of each ``search_text``, with the match count as ``total``.

        ``searches`` has one string column, of any length; duplicates and nulls are dropped. Matching is by whole
        word and ignores case and order. A search with no words or no matches returns one row of nulls with a
        total of 0. Searches with the same set of words are evaluated once.
        """
        queries = searches.toDF("search_text").dropna().distinct()
        queries = materialize(
            queries.select("search_text", _sorted_distinct_words(F.col("search_text"))),
            "searches",
        )
        candidates = materialize(
            self.candidates(queries.select("words").distinct()), "candidates"
        )
        entries = self.entries.selectExpr("entry", "row", "words AS row_words")
        joined = lookup(candidates, entries, ["entry"], "inner", salt_by="words")
        matches = joined.where(contains_all(joined.row_words, joined.words)).select(
            "words", "row"
        )
        matches = materialize(matches, "matches")

        totals = matches.groupBy("words").agg(F.count("*").alias("total"))
        queries = materialize(
            lookup(queries, totals, ["words"], salt_by="search_text").fillna(
                {"total": 0}
            ),
            "totals",
        )
        hits = lookup(
            matches,
            queries.where("total > 0"),
            ["words"],
            "inner",
            salt_by=F.to_json("row"),
        )
        results = hits.unionByName(queries.where("total = 0"), allowMissingColumns=True)
        return results.select("search_text", "row.*", "total")

    def candidates(self, word_sets: DataFrame) -> DataFrame:
        """Pair each set of ``words`` with every ``entry`` that has its rarest word and passes the signature filter."""
        query_words = word_sets.selectExpr("words", _SIGNATURE_EXPR).withColumn(
            "word", F.explode("words")
        )
        word_counts = lookup(
            query_words, self.frequencies, ["word"], salt_by="words"
        ).fillna({"count": 0})
        rarest_words = word_counts.groupBy("words", "signature").agg(
            F.expr("min_by(word, struct(count, word)) AS word")
        )
        postings = self.entries.selectExpr(
            "explode(words) AS word", "entry", "signature AS row_signature"
        )
        matched_postings = lookup_exploded(
            postings,
            materialize(rarest_words, "rarest-words"),
            ["word"],
            salt_by="entry",
        )
        return matched_postings.where("row_signature & signature = signature").select(
            "words", "entry"
        )


def _sorted_distinct_words(text: Column) -> Column:
    return F.sort_array(F.array_distinct(words(text))).alias("words")
