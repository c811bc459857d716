"""Detect licences by the Dice coefficient of word bigrams, using only DataFrame operations.

A licence is usually a small part of a document, so templates are compared with *passages*: arbitrary spans of
consecutive words. For a given template, a text alternates between *runs* of bigrams that are in the template and
*gaps* of bigrams that are not. If a passage contains c of the template's b distinct bigrams, and g is the sum of
its gaps' distinct bigram counts, its coefficient is 2c / (b + c + g). These bounds prune without losing matches:

- To reach a threshold t, c must be at least bt / (2 - t), and g at most 2b(1 - t) / t.
- A match must contain at least one of the template's indexed rare bigrams, so documents with none are dropped.
- A document is only searched for templates with which it shares enough bigrams.
- The best passages start and end on run boundaries. A verbatim licence is a single run, regardless of length.

The templates are broadcast, and no text is shuffled. Bigrams are compared as 64-bit hashes.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import let, with_computed
from tallymill.functions.text import contains_all
from tallymill.llm.license_templates import TEMPLATES, LicenseTemplate
from tallymill.llm.rows import text_or_empty, text_variant_hash
from tallymill.operators.joins import lookup
from tallymill.sources.scratch import materialize

# Limits the size of the broadcast template table.
MAX_TEMPLATE_CHARACTERS = 10_000_000

_DOC_KEY = ["doc_id", "variant"]
# SPDX tag values and version numbers are each a single token. A trailing ".0" is dropped.
_WORD_PATTERN = (
    r"((?<=identifier: )[\w.-]*\w|\d++(?:\.(?!0\b)\d++)++|\p{Alnum}++)(?:\.0\b)?"
)
_EPSILON = 1e-9
_BIN_BITS = 8


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, the best ``license``, its ``similarity`` and all matched ``licenses`` for each input row.

    The full text is normalised to lower-case ASCII alphanumeric tokens, with "licence" rewritten as "license".
    Line breaks are ignored. A passage matches a template if it reaches ``threshold`` and contains every bigram of
    the template's identifying phrases, so wording shared between notices cannot make up for a wrong name or version.

    Related licences can match the same text. Only a template's best passage from each start position is considered,
    and it is suppressed if a better match overlaps more than half of it. Ties in similarity are broken by the
    larger template, then by licence name in alphabetical order.

    A document with no match, including a null or empty one, gets a null licence and similarity and an empty
    list. Rows with a duplicate or null ``doc_id`` are each scored on their own text. Other columns are
    ignored, and empty input yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("too many templates for one scan")
    templates_df = _build_template_table(docs_df.sparkSession, templates, threshold)
    texts_df = docs_df.select(
        "doc_id", text_variant_hash(), text_or_empty().alias("text")
    )
    matches_df = materialize(
        _find_matches(_find_candidates(texts_df, templates_df), threshold).distinct(),
        "matches",
    )
    license_ids = F.sort_array(F.collect_set("rank.license"))
    licenses_df = (
        _suppress_overlapping_matches(matches_df)
        .groupBy(*_DOC_KEY)
        .agg(F.min("rank").alias("best"), license_ids.alias("licenses"))
    )
    result_df = lookup(
        texts_df.drop("text"),
        materialize(licenses_df, "licenses"),
        _DOC_KEY,
        nulls_match=True,
    )
    return result_df.selectExpr(
        "doc_id",
        "best.license",
        "-best.minus_similarity AS similarity",
        "coalesce(licenses, array()) AS licenses",
    )


def _bigrams(text: Column | str) -> Column:
    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, i: F.xxhash64(F.get(words, i), word),
        )

    return let(
        F.regexp_extract_all(
            F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
            F.lit(_WORD_PATTERN),
        ),
        hash_bigrams,
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Build a table with one row per template, holding its bigrams and pruning bounds.

    ``number`` is the template ID and ``license`` its licence. ``template`` holds its distinct bigrams, ``buckets``
    the same bigrams in hash buckets, and ``naming`` the bigrams of its identifying phrases. A match needs at
    least ``least`` shared bigrams and can have at most ``most_gaps`` gap bigrams.
    """
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    parsed = F.from_json(
        templates_json,
        "array<struct<license string, text string, naming array<string>>>",
    )
    df = spark.range(0, 1, 1, 1).select(F.posexplode(parsed).alias("number", "row"))
    required_bigrams = F.flatten(F.transform("row.naming", _bigrams)).alias("naming")
    df = df.select(
        "number",
        "row.license",
        F.array_distinct(_bigrams("row.text")).alias("template"),
        required_bigrams,
    )
    template_size = F.size("template")
    n_buckets = F.ceil(4 * F.sqrt(template_size)).cast("int")
    derived_cols = {
        "least": F.ceil(template_size * (threshold / (2 - threshold)) - _EPSILON).cast(
            "int"
        ),
        "most_gaps": F.floor(template_size * (2 / threshold - 2) + _EPSILON).cast(
            "int"
        ),
        "buckets": F.transform(
            F.sequence(F.lit(0), n_buckets - 1),
            lambda bucket: F.filter(
                "template", lambda bigram: F.pmod(bigram, n_buckets) == bucket
            ),
        ),
    }
    return materialize(
        df.where(template_size > 0).withColumns(derived_cols), "templates"
    )


def _index_by_rare_bigrams(templates_df: DataFrame) -> dict[int, list[int]]:
    """Build an inverted index from rare bigrams to template IDs, for prefix filtering.

    A template with identifying phrases is indexed by their rarest bigram. Any other template is indexed by its
    k + 1 rarest bigrams, where k is the number of bigrams that a match may be missing.
    """
    bigrams_df = templates_df.selectExpr(
        "number",
        "if(size(naming) > 0, 1, size(template) - least + 1) AS needed",
        "explode(if(size(naming) > 0, array_distinct(naming), template)) AS pair",
    )
    bigrams_df = bigrams_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY pair) AS holders"
    )
    ranked_df = bigrams_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY number ORDER BY holders, pair) AS place"
    )
    return dict(
        ranked_df.where("place <= needed")
        .groupBy("pair")
        .agg(F.collect_list("number"))
        .collect()
    )


def _find_candidates(docs_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Join each document's ``bigrams`` to every template with which it shares enough bigrams."""
    rare_index = _index_by_rare_bigrams(templates_df)
    keys_json, ids_json = (
        F.lit(json.dumps(list(view)))
        for view in (rare_index.keys(), rare_index.values())
    )
    index_map = F.map_from_arrays(
        F.from_json(keys_json, "array<bigint>"),
        F.from_json(ids_json, "array<array<int>>"),
    )

    docs_df = docs_df.where(
        F.exists(_bigrams("text"), lambda bigram: bigram.isin(*rare_index))
    )
    docs_df = with_computed(docs_df, "bigrams", _bigrams("text")).drop("text")
    rare_bigrams = F.array_distinct(
        F.filter("bigrams", lambda bigram: bigram.isin(*rare_index))
    )
    template_ids = F.array_distinct(
        F.flatten(
            F.transform(rare_bigrams, lambda bigram: F.element_at(index_map, bigram))
        )
    )
    joined_df = docs_df.withColumn("number", F.explode(template_ids)).join(
        F.broadcast(templates_df), "number"
    )
    return joined_df.where(
        let(F.array_intersect("bigrams", "template"), _has_enough_overlap)
    )


def _has_enough_overlap(common: Column) -> Column:
    return (F.size(common) >= F.col("least")) & contains_all(common, F.col("naming"))


def _find_matches(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Return the best passage starting at each run, if it reaches ``threshold``.

    Each match has a ``start``, an ``end`` and a ``rank``, where a lower rank is better.
    """

    def is_in_template(bigram: Column) -> Column:
        return F.array_contains(
            F.get("buckets", F.pmod(bigram, F.size("buckets")).cast("int")), bigram
        )

    def find_boundaries(flags: Column) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.size(flags) - 2),
            lambda i: F.get(flags, i) != F.get(flags, i + 1),
        )

    def build_runs(boundaries: Column) -> Column:
        def build_run(i: Column) -> Column:
            start = F.get(boundaries, i)
            end = F.get(boundaries, i + 1)
            gap_size = F.size(
                F.array_distinct(_slice_bigrams(F.get(boundaries, i - 1), start))
            )
            return F.struct(
                start.alias("start"), end.alias("end"), gap_size.alias("gap_before")
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(boundaries) - 2, F.lit(2)), build_run
        )

    padded_flags = F.concat(
        F.lit([False]), F.transform("bigrams", is_in_template), F.lit([False])
    )
    df = with_computed(
        candidates_df, "runs", let(let(padded_flags, find_boundaries), build_runs)
    )
    passages = F.transform(
        "runs", lambda run, run_idx: _best_passage(run, run_idx, threshold)
    )
    matches = F.filter(passages, lambda passage: passage.similarity >= threshold)
    df = df.select(
        *_DOC_KEY,
        "license",
        (-F.size("template")).alias("minus_size"),
        F.inline(matches),
    )
    rank_expr = "struct(-similarity AS minus_similarity, minus_size, license) AS rank"
    return df.selectExpr(*_DOC_KEY, "start", "end", rank_expr)


def _best_passage(first_run: Column, run_idx: Column, threshold: float) -> Column:
    """Return ``start``, ``end`` and ``similarity`` of the best passage from ``first_run``. Ties go to the shortest."""
    template_size = F.size("template")

    def make_state(*values: Column) -> Column:
        field_names = ("in_runs", "in_gaps", "similarity", "start", "end")
        return F.struct(
            *(value.alias(name) for value, name in zip(values, field_names))
        )

    def extend_passage(acc: Column, run: Column) -> Column:
        n_run_bigrams = acc.in_runs + run.end - run.start
        n_gap_bigrams = F.when(acc.in_runs > 0, acc.in_gaps + run.gap_before).otherwise(
            0
        )

        def dice(n_common: Column) -> Column:
            return 2 * n_common / (template_size + n_common + n_gap_bigrams)

        def exact_similarity(common: Column) -> Column:
            return F.when(_has_enough_overlap(common), dice(F.size(common)))

        def update_state(similarity: Column) -> Column:
            end = F.when(similarity > acc.similarity, run.end).otherwise(acc.end)
            return make_state(
                n_run_bigrams,
                n_gap_bigrams,
                F.greatest(similarity, acc.similarity),
                first_run.start,
                end,
            )

        can_improve = dice(F.least(n_run_bigrams, template_size)) >= F.greatest(
            acc.similarity, F.lit(threshold)
        )
        return let(
            F.when(
                can_improve,
                let(
                    F.array_intersect(
                        _slice_bigrams(first_run.start, run.end), "template"
                    ),
                    exact_similarity,
                ),
            ),
            update_state,
        )

    # Every gap has at least one bigram, so a match spans at most most_gaps + 1 runs.
    candidate_runs = F.slice("runs", run_idx + 1, F.col("most_gaps") + 1)
    return F.aggregate(
        candidate_runs,
        make_state(F.lit(0), F.lit(0), F.lit(0.0), first_run.start, first_run.end),
        extend_passage,
    )


def _slice_bigrams(start: Column, end: Column) -> Column:
    return F.slice("bigrams", start + 1, end - start)


def _suppress_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Drop each match that a better match overlaps by more than half.

    Such an overlap always covers the match's midpoint, so the midpoint's bin can be used as a join key.
    """
    bins_expr = f"explode(sequence(shiftright(start, {_BIN_BITS}), shiftright(end, {_BIN_BITS}))) AS bin"
    span_bins_df = matches_df.selectExpr("*", bins_expr).alias("rival")
    midpoints_df = matches_df.selectExpr(
        "*", f"shiftright(start + end, {_BIN_BITS + 1}) AS bin"
    ).alias("own")
    join_condition = """own.doc_id <=> rival.doc_id AND own.variant = rival.variant AND own.bin = rival.bin
        AND rival.rank < own.rank
        AND 2 * (least(own.end, rival.end) - greatest(own.start, rival.start)) > own.end - own.start"""
    return midpoints_df.join(
        span_bins_df.hint("merge"), F.expr(join_condition), "left_anti"
    )
