"""Score indicators by their rank within a group."""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import require_columns
from tallymill.functions.numbers import nan_to_null
from tallymill.operators.joins import lookup, hashable_row
from tallymill.operators.ordering import with_group_row_number, with_running_sum
from tallymill.operators.sizing import limit_sketch_partitions, with_size_stats
from tallymill.sources.scratch import materialize

DEFAULT_LABELS = tuple(range(100, 1001, 100))
QUANTILE_BINS = 10


@dataclass(frozen=True)
class ScoreRule:
    """Score ``source`` into ``output``. The lowest values get the first label, or the highest if ``reverse``."""

    source: str
    output: str
    labels: Sequence[int] = DEFAULT_LABELS
    reverse: bool = False

    def __post_init__(self):
        if not self.labels or not all(type(label) is int for label in self.labels):
            raise ValueError(
                f"{self.output}: labels must be a non-empty list of integers"
            )
        if not isinstance(self.reverse, bool):
            raise ValueError(f"{self.output}: reverse must be true or false")

    def sort_value(self) -> Column:
        """Return the source column as a double that increases with rank, or null if it is null or NaN."""
        value = nan_to_null(self.source).cast("double")
        return -value if self.reverse else value

    def label(self, position: Column) -> Column:
        """Return the label at the 1-based ``position``, or null if ``position`` is null."""
        return F.get(
            F.expr(f"array({', '.join(map(str, self.labels))})"),
            position.cast("int") - 1,
        )


@dataclass(frozen=True)
class ScoreProfile:
    """The grouping column to rank within and the scoring rules to apply."""

    group_by: str
    rules: Sequence[ScoreRule]

    def __post_init__(self):
        if not 0 < len(self.rules) == len(set(self.outputs)):
            raise ValueError(
                "a profile needs at least one rule, and a different output for each"
            )

    @property
    def outputs(self) -> list[str]:
        return [rule.output for rule in self.rules]

    @classmethod
    def from_dict(cls, config: Mapping) -> "ScoreProfile":
        try:
            rules = tuple(ScoreRule(**rule) for rule in config.get("rules", ()))
            return cls(**{**config, "rules": rules})
        except TypeError as error:
            raise ValueError(f"invalid score profile: {error}") from error

    def check(self, df: DataFrame) -> None:
        source_cols = [rule.source for rule in self.rules]
        require_columns(df, [self.group_by], numeric=source_cols, absent=self.outputs)


def _unpivot_rule_values(
    df: DataFrame, profile: ScoreProfile, *passthrough_cols: str
) -> DataFrame:
    """Unpivot the values to rank into ``_rule`` and ``_value`` so that all rules share the same shuffles."""
    values = F.posexplode(
        F.array(*(rule.sort_value() for rule in profile.rules))
    ).alias("_rule", "_value")
    rows_with_group = df.where(F.col(profile.group_by).isNotNull())
    return rows_with_group.select(profile.group_by, *passthrough_cols, values).where(
        "_value IS NOT NULL"
    )


def _count_cut_points_below(cut_points: Column, rule: ScoreRule) -> Column:
    """Count the sorted ``cut_points`` (at most one per label) below the row's value; null if the value is null."""
    value = rule.sort_value()
    step_sizes = F.lit(
        [2**power for power in reversed(range(len(rule.labels).bit_length()))]
    )

    def binary_search_step(acc: Column, step: Column) -> Column:
        return F.when(F.get(cut_points, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return F.when(
        value.isNotNull(), F.aggregate(step_sizes, F.lit(0), binary_search_step)
    )


def rank_scores(df: DataFrame, profile: ScoreProfile) -> DataFrame:
    """Add each rule's score: the label at position ``ceil(rank / n * labels)``, with ties sharing the lowest rank.

    Null and NaN values, and rows with a null group, get a null score and are excluded from the ranking.

    A score changes at only a few indicator values. These cut points are computed from the counts per distinct
    value and then compared with each row, which avoids sorting the full table.
    """
    profile.check(df)

    def build_score(rule_index: int, rule: ScoreRule) -> Column:
        cut_points = F.col("_cuts")[rule_index]
        return rule.label(
            F.get(cut_points.numbers, _count_cut_points_below(cut_points.values, rule))
        )

    scores = {
        rule.output: build_score(rule_index, rule)
        for rule_index, rule in enumerate(profile.rules)
    }
    cut_points = materialize(_compute_exact_cut_points(df, profile), "cuts")
    return (
        lookup(df, cut_points, [profile.group_by], salt_by=hashable_row(df))
        .withColumns(scores)
        .drop("_cuts")
    )


def _compute_exact_cut_points(df: DataFrame, profile: ScoreProfile) -> DataFrame:
    """Return ``_cuts`` per group: each rule's assigned label positions (``numbers``) and their maximum ``values``."""
    partition_cols = [profile.group_by, "_rule"]
    value_counts = (
        _unpivot_rule_values(df, profile)
        .groupBy(*partition_cols, "_value")
        .agg(F.count("*").alias("_ties"))
    )
    ranked = with_running_sum(
        value_counts, partition_cols, ["_value"], "_ties", "_up_to", "_n"
    )
    label_count = F.lit([len(rule.labels) for rule in profile.rules])[F.col("_rule")]
    label_position = F.ceil(F.expr("(_up_to - _ties + 1) / _n") * label_count)
    cut_points = ranked.groupBy(*partition_cols, label_position.alias("_number")).agg(
        F.max("_value").alias("_value")
    )

    def collect_cut_points(rule_index: int) -> Column:
        sorted_cuts = F.sort_array(
            F.collect_list(
                F.when(F.col("_rule") == rule_index, F.struct("_number", "_value"))
            )
        )
        return F.struct(
            sorted_cuts["_number"].alias("numbers"),
            sorted_cuts["_value"].alias("values"),
        )

    cuts_by_rule = F.array(*map(collect_cut_points, range(len(profile.rules))))
    return cut_points.groupBy(profile.group_by).agg(cuts_by_rule.alias("_cuts"))


def approximate_rank_scores(
    df: DataFrame, profile: ScoreProfile, rank_error: float = 0.001
) -> DataFrame:
    """Approximate `rank_scores` with single-pass quantile sketches. Ranks are off by at most ``rank_error * n + 1``."""
    profile.check(df)
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie between 0 and 1")
    # Use a quarter of the error budget to leave room for rounding to integer ranks.
    accuracy = math.ceil(4 / rank_error)

    def build_sketch(rule: ScoreRule) -> Column:
        probabilities = [
            position / len(rule.labels) for position in range(1, len(rule.labels) + 1)
        ]
        cut_points = F.percentile_approx(rule.sort_value(), probabilities, accuracy)
        return F.struct(cut_points.alias("cuts"), F.count(rule.sort_value()).alias("n"))

    def build_score(rule_index: int, rule: ScoreRule) -> Column:
        sketch = F.col("_sketches")[rule_index]
        label_count = len(rule.labels)
        value = rule.sort_value()
        bin_index = F.least(
            _count_cut_points_below(sketch.cuts, rule), F.lit(label_count - 1)
        )
        # Convert to a rank first so that small groups, where some labels go unused, are scored correctly.
        rank = F.floor(bin_index * sketch.n / label_count) + 1
        return F.when(
            value.isNotNull(), rule.label(F.ceil(rank * label_count / sketch.n))
        )

    sketches_by_rule = F.array(*map(build_sketch, profile.rules)).alias("_sketches")
    sketches = (
        limit_sketch_partitions(df).groupBy(profile.group_by).agg(sketches_by_rule)
    )
    scores = {
        rule.output: build_score(rule_index, rule)
        for rule_index, rule in enumerate(profile.rules)
    }
    joined = lookup(
        df, with_size_stats(sketches), [profile.group_by], salt_by=hashable_row(df)
    )
    return joined.withColumns(scores).drop("_sketches")


def quantile_scores(df: DataFrame, profile: ScoreProfile, row_key: str) -> DataFrame:
    """Add each row's rank within its group as ``<source>_rank``, and score that rank's decile across all groups.

    Ties are broken by the unique ``row_key``. Raises ``ValueError`` if the bin edges are not distinct.
    """
    profile.check(df)
    rank_cols = [f"{rule.source}_rank" for rule in profile.rules]
    require_columns(df, [row_key], absent=rank_cols)
    if any(len(rule.labels) != QUANTILE_BINS for rule in profile.rules):
        raise ValueError(f"quantile scores need exactly {QUANTILE_BINS} labels")
    if len(set(rank_cols)) < len(rank_cols):
        raise ValueError("quantile scores take each source once")

    partition_cols = [profile.group_by, "_rule"]
    values = _unpivot_rule_values(df, profile, row_key)
    group_sizes = values.groupBy(*partition_cols).agg(F.count("*").alias("_size"))
    # Safe to collect: N rows yield fewer than sqrt(2N) distinct group sizes.
    size_counts = group_sizes.groupBy("_rule", "_size").count().collect()
    scores = {}
    for rule_index, (rule, rank_col) in enumerate(zip(profile.rules, rank_cols)):
        edges = compute_rank_bin_edges(
            {size: count for index, size, count in size_counts if index == rule_index},
            QUANTILE_BINS,
        )
        if len(set(edges)) < len(edges):
            raise ValueError(
                f"{rule.source}: bin edges are not distinct: {[float(edge) for edge in edges]}"
            )
        above_edge_flags = (
            (F.col(rank_col) > math.floor(edge)).cast("int") for edge in edges[1:-1]
        )
        scores[rule.output] = F.when(
            F.isnotnull(rank_col), rule.label(sum(above_edge_flags, F.lit(1)))
        )

    ranked = with_group_row_number(
        values, partition_cols, ["_value", row_key], "_place", "_size"
    )
    rank_exprs = (
        F.expr(f"max(if(_rule = {rule_index}, _place + 1, NULL))")
        for rule_index in range(len(rank_cols))
    )
    ranks = ranked.groupBy(row_key).agg(*rank_exprs).toDF(row_key, *rank_cols)
    return df.join(ranks, row_key, "left").withColumns(scores)


def compute_rank_bin_edges(
    group_counts_by_size: Mapping[int, int], num_bins: int
) -> list[Fraction]:
    """Return the exact, linearly interpolated quantiles of all ranks, where a group of size n has ranks 1 to n."""
    if not group_counts_by_size:
        return []
    ranks = range(max(group_counts_by_size) + 1)

    def count_up_to(rank: int) -> int:
        return sum(
            min(rank, size) * count for size, count in group_counts_by_size.items()
        )

    def get_rank_at(position: int) -> int:
        return bisect_left(ranks, position + 1, key=count_up_to)

    edges = []
    for edge_index in range(num_bins + 1):
        position = Fraction(edge_index * (count_up_to(ranks[-1]) - 1), num_bins)
        lower = get_rank_at(math.floor(position))
        upper = get_rank_at(math.ceil(position))
        edges.append(lower + (upper - lower) * (position % 1))
    return edges
