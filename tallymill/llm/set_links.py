"""Find exact Jaccard similarity edges within groups of sets, without enumerating all pairs of a large group.

For a threshold p/q, sets X and Y are similar if (q + p) * |X ^ Y| <= (q - p) * (|X| + |Y|), where ^ is the
symmetric difference. Each member has ``tokens`` (initially its full set) and an offset ``debt`` (initially
-(q - p) * |X|), so the condition becomes

    debt(X) + debt(Y) + (q + p) * |tokens(X) ^ tokens(Y)| <= 0.

A group within the size limit is compared in a single task. An oversized group is split:

1. Each member is replaced by its symmetric difference from the group's *core*, the tokens present in a majority
   of members. This preserves distances, reduces near-duplicates to their edits, and leaves no token in more than
   half of the members.
2. Members that are similar to the most central member (the ``hub``) even if their differences are disjoint are
   flagged ``near``. They get one edge to the hub and need no edges among themselves.
3. Every other similar pair shares a token, and is found in the subgroup of its rarest shared token. There, members
   keep that token and the more frequent ones, and the cost of the rarer ones is added to ``debt``. Members are
   assigned only to subgroups in which their remaining tokens could still offset that cost.

A subgroup has at most half of its parent's members, so the number of splitting rounds is logarithmic.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.components import label_components
from tallymill.operators.joins import lookup, lookup_exploded
from tallymill.sources.scratch import materialize

_TOKENS_PER_TASK = 2**21
_MATRIX_COLUMNS = 2**15


def find_spanning_edges(
    sets: DataFrame, threshold: float, max_task_members: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between nodes with the same connected components as each group's similar pairs.

    ``sets`` has the bigint columns ``group``, ``member`` (unique) and ``node`` (the node the member represents),
    plus the member's distinct bigint ``tokens``. A pair is similar if its Jaccard similarity is at least
    ``threshold``. No task compares more than ``max_task_members`` sets at once.
    """
    if max_task_members < 2:
        raise ValueError("task_members must be at least 2")
    p, q = Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    size = F.size("tokens").cast("bigint")
    sets = sets.select(
        "group",
        "member",
        "node",
        "tokens",
        size.alias("size"),
        ((p - q) * size).alias("debt"),
    )
    members = materialize(sets, "sets")
    is_oversized = F.expr(
        f"n > {max_task_members} OR (n > 2 AND size > {_TOKENS_PER_TASK})"
    )
    edges, small_groups = [], []
    while True:
        groups = members.groupBy("group").agg(
            F.count("*").alias("n"), F.sum("size").alias("size")
        )
        oversized = materialize(groups.where(is_oversized).drop("size"), "crowds")
        if oversized.isEmpty():
            break
        small_groups.append(
            lookup(members, oversized, ["group"], "left_anti", salt_by="member")
        )
        diffs = _diff_against_core(
            lookup(members, oversized, ["group"], "inner", salt_by="member"), q + p
        )
        edges.append(diffs.where("near").selectExpr("node AS a", "hub AS b"))
        members = _split_into_subgroups(diffs, q + p)

    def find_group_edges(group: pa.Table) -> pa.Table:
        return _spanning_edges_in_group(group, q + p)

    groups = reduce(DataFrame.unionByName, small_groups, members).groupBy("group")
    return reduce(
        DataFrame.unionByName,
        edges,
        groups.applyInArrow(find_group_edges, "a bigint, b bigint"),
    )


def _diff_against_core(members: DataFrame, token_cost: int) -> DataFrame:
    """Replace each member's ``tokens`` with the symmetric difference from the core of its group of ``n`` members.

    ``excess`` is ``debt`` plus the cost of all these tokens. ``hub`` is the node with the group's minimum excess,
    which is stored in ``least``. A core has fewer than twice as many tokens as the average member.
    """
    counts = (
        members.select("group", "n", F.explode("tokens").alias("token"))
        .groupBy("group", "n", "token")
        .count()
    )
    cores = (
        counts.where("2 * count > n")
        .groupBy("group")
        .agg(F.collect_list("token").alias("core"))
    )
    members = lookup(members, materialize(cores, "cores"), ["group"], salt_by="member")
    core = F.coalesce("core", F.array())
    members = members.withColumn(
        "tokens",
        F.concat(F.array_except("tokens", core), F.array_except(core, "tokens")),
    )
    excess_expr = f"debt + {token_cost}L * size(tokens) AS excess"
    members = materialize(
        members.selectExpr("group", "member", "node", "tokens", excess_expr),
        "differences",
    )
    hubs = members.groupBy("group").agg(
        F.min("excess").alias("least"),
        F.min_by("node", F.struct("excess", "node")).alias("hub"),
    )
    members = lookup(
        members, materialize(hubs, "hubs"), ["group"], "inner", salt_by="member"
    )
    return members.withColumn("near", F.expr("excess + least <= 0"))


def _split_into_subgroups(diffs: DataFrame, token_cost: int) -> DataFrame:
    """Assign members to subgroups, keeping only subgroups that may contain an edge to a non-``near`` member.

    Two members are similar if their excesses sum to at most twice the cost of their shared tokens. A member that
    keeps ``size`` tokens can therefore match only members whose excess is at most its ``reach``.
    """
    ordered = materialize(_order_tokens_by_frequency(diffs), "ordered")
    candidates = ordered.select(
        "group", "member", "excess", "least", "near", F.inline("cuts")
    )
    candidates = candidates.withColumn(
        "reach", F.expr(f"2L * {token_cost} * size - excess")
    ).where("reach >= least")
    subgroups = candidates.groupBy("group", "holders").agg(
        F.count("*").alias("n"),
        F.expr("min(excess) AS any_excess"),
        F.expr("max(reach) AS any_reach"),
        F.expr("min(excess) FILTER (WHERE NOT near) AS far_excess"),
        F.expr("max(reach) FILTER (WHERE NOT near) AS far_reach"),
    )
    subgroups = subgroups.where(
        "n > 1 AND far_excess <= any_reach AND any_excess <= far_reach"
    )
    subgroups = materialize(
        subgroups.withColumn("subgroup", F.monotonically_increasing_id()), "subgroups"
    )
    members = lookup_exploded(
        candidates, subgroups, ["group", "holders"], salt_by="member"
    ).where(
        "reach >= if(near, far_excess, any_excess) AND excess <= if(near, far_reach, any_reach)"
    )
    members = lookup_exploded(
        members,
        ordered.select("group", "member", "node", "tokens"),
        ["group", "member"],
    )
    prefix_exprs = (
        "slice(tokens, 1, size) AS tokens",
        "size",
        f"excess - {token_cost}L * size AS debt",
    )
    return materialize(
        members.selectExpr("subgroup AS group", "member", "node", *prefix_exprs), "sets"
    )


def _order_tokens_by_frequency(diffs: DataFrame) -> DataFrame:
    """Keep only the ``tokens`` each member shares with another member, sorted by descending frequency.

    Tokens that occur in exactly the same members are adjacent and form one subgroup, identified by the hash
    ``holders``. For each such run, ``cuts`` contains that hash and the length of the prefix ending with the run.
    """
    postings = diffs.withColumn("token", F.explode("tokens")).drop("tokens", "hub")
    shared_tokens = postings.groupBy("group", "token").agg(
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64("member")).alias("holders"),
    )
    shared_tokens = materialize(shared_tokens.where("frequency > 1"), "shared")
    postings = lookup_exploded(
        postings, shared_tokens, ["group", "token"], salt_by="member"
    )
    member_columns = ["group", "member", "node", "excess", "least", "near"]
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("frequency", "holders", "token")), asc=False
    )
    token_lists = postings.groupBy(*member_columns).agg(sorted_tokens.alias("held"))
    prefixes = F.transform(
        "held",
        lambda entry, i: F.struct(
            entry.holders.alias("holders"), (i + 1).alias("size")
        ),
    )
    run_ends = F.filter(
        prefixes,
        lambda prefix: ~F.get("held", prefix["size"]).holders.eqNullSafe(
            prefix.holders
        ),
    )
    return token_lists.select(
        *member_columns, F.col("held.token").alias("tokens"), run_ends.alias("cuts")
    )


def _spanning_edges_in_group(group: pa.Table, token_cost: int) -> pa.Table:
    """Return edges from each node to its connected component's root, for one group within the size limit."""
    nodes, cost_offsets, sizes = (
        group[name].to_numpy() for name in ("node", "debt", "size")
    )
    excess = cost_offsets + token_cost * sizes
    adjacency = excess[
        :, None
    ] + excess <= 2 * token_cost * _pairwise_intersection_sizes(
        group["tokens"].combine_chunks()
    )
    roots = label_components(len(nodes), *np.nonzero(np.triu(adjacency, 1)))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _pairwise_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Count shared tokens per pair of sets by multiplying the incidence matrix by its transpose in column blocks."""
    rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets))
    blocks, columns = np.divmod(
        sets.flatten().dictionary_encode().indices.to_numpy(), _MATRIX_COLUMNS
    )
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        incidence = np.zeros((len(sets), columns[in_block].max() + 1), np.float32)
        incidence[rows[in_block], columns[in_block]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
