"""Build a trie of conversation prefixes and measure the savings from processing each shared prefix only once.

Conversations are sharded by id range, so shards stay small even when many conversations share a prefix. Each shard
gets a vertical (inverted) index from (position, turn) to the bitset of conversations with that turn there (Zaki,
"Scalable algorithms for association mining", 2000). A depth-first traversal intersects a node's bitset with those
postings to find its children, their member counts and the conversations that end at it. The per-shard tries are
then merged by aggregation. Turns and paths are compared by 128-bit digests to avoid shuffling their texts.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.rows import text_or_empty
from tallymill.operators.joins import lookup
from tallymill.sources.scratch import materialize

# Conversations whose ids differ only in this many low-order bits belong to the same shard.
SHARD_BITS = 8

_DIGEST_BYTES = 16
_ROOT_DIGEST = bytes(_DIGEST_BYTES)
_BATCH_ROWS = 10_000
_SHARD_NODE_SCHEMA = (
    "shard bigint, entered bigint, left bigint, node binary, parent binary, depth bigint, turn_digest binary, "
    "n_chars bigint, conv_id bigint, n_convs bigint, end_ids array<bigint>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as DataFrames, where ``node`` is the digest of a sequence of turns.

    ``nodes`` has one row per node with its ``parent`` and ``depth``, the ``turn_digest`` and ``n_chars`` of its last
    turn, and the following metrics. A node's members are the conversations with its prefix, and its subtree
    includes the node itself.

    - ``conv_id`` and ``parent_conv_id``: the minimum member id of the node and of its parent.
    - ``n_convs`` and ``n_ends``: the number of members, and the number that end at the node.
    - ``n_children`` and ``n_leaves``: the number of children, and the number of leaves in its subtree.
    - ``saved_chars``: the sum of ``(n_convs - 1) * n_chars`` over its subtree.

    ``ends`` has one row per node and ``shard``, with the ascending ``end_ids`` of the members that end at the node.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of each node's last turn. Both are null for the root."""
        texts = self.turns.select("turn_digest", "role", "text").dropDuplicates(
            ["turn_digest"]
        )
        return lookup(self.nodes, texts, ["turn_digest"], salt_by="node")

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the hash of each node's comma-separated end ids in ascending order.

        The hash is updated one shard at a time, so a node's full id list is never collected in memory.
        """

        def hash_end_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
            for node, node_rows in groupby(rows, itemgetter(0)):
                digest = hashlib.sha256()
                for index, (_, ids) in enumerate(node_rows):
                    digest.update(b"," * (index > 0) + ",".join(map(str, ids)).encode())
                yield node, digest.hexdigest()

        sorted_ends = (
            self.ends.repartition("node")
            .sortWithinPartitions("node", "shard")
            .select("node", "end_ids")
        )
        digests = _map_partitions(
            sorted_ends, hash_end_ids, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, shard_bits: int = SHARD_BITS
) -> PrefixTrie:
    """Build the trie of ``turns``, which has an integer ``conv_id``, the sort key ``turn``, ``role`` and ``text``.

    Every distinct conversation prefix is a node, and the root is the empty prefix. A node's members are the
    conversations that start with its prefix. ``conv_ids`` may list additional conversations, which end at the root.

    A null role or text is treated as empty, and texts are compared in full regardless of length. Null turn numbers
    sort first and ties are broken by role and text, so a duplicate row counts as a repeated turn. Rows with a null
    ``conv_id`` and extra columns are ignored. With no conversations, the trie has no nodes. Each conversation is
    traversed by a single task, which needs a few hundred bytes of memory per turn.
    """
    conv_id = F.col("conv_id").cast("bigint")
    role = text_or_empty("role")
    text = text_or_empty()
    digest = F.unhex(
        F.substring(
            F.sha2(F.concat_ws(":", F.length(role), role, text), 256),
            1,
            2 * _DIGEST_BYTES,
        )
    )
    turns = turns.select(
        conv_id,
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("turn_digest"),
    )
    turns = turns.where("conv_id IS NOT NULL")

    # Only turns with a duplicate turn number need their text as a sort tiebreaker.
    tied_turns = materialize(
        turns.groupBy("conv_id", "turn").count().where("count > 1"), "tied-turns"
    )
    steps = lookup(turns, tied_turns, ["conv_id", "turn"], nulls_match=True).selectExpr(
        "conv_id",
        "turn",
        "if(count > 1, struct(role, text), NULL) AS tie",
        "turn_digest",
        "length(text) AS n_chars",
    )
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.select(conv_id).dropna(), allowMissingColumns=True
        )
    sharded = steps.withColumn(
        "shard", F.shiftright("conv_id", shard_bits)
    ).repartition("shard")
    sorted_steps = sharded.sortWithinPartitions("conv_id", "turn", "tie")
    sorted_steps = sorted_steps.select("shard", "conv_id", "turn_digest", "n_chars")
    shard_nodes = materialize(
        _map_partitions(sorted_steps, _traverse_shards, _SHARD_NODE_SCHEMA),
        "shard-nodes",
    )
    ends = shard_nodes.where("size(end_ids) > 0").select("node", "shard", "end_ids")
    return PrefixTrie(_merge_shard_nodes(shard_nodes), ends, turns)


def _traverse_shards(steps: Iterator[tuple]) -> Iterator[tuple]:
    for shard, rows in groupby(steps, itemgetter(0)):
        conversations = {
            conv_id: [(digest, n_chars) for _, _, digest, n_chars in turns if digest]
            for conv_id, turns in groupby(rows, itemgetter(1))
        }
        yield from (
            (shard, *node)
            for node in _traverse_shard(
                list(conversations), list(conversations.values())
            )
        )


def _traverse_shard(
    conv_ids: list[int], paths: list[list[tuple[bytes, int]]]
) -> Iterator[tuple]:
    """Yield the nodes of one shard with their DFS entry and exit times. ``conv_ids`` must be in ascending order."""
    postings = defaultdict(int)
    members_by_length = defaultdict(int)
    for bit, path in enumerate(paths):
        members_by_length[len(path)] |= 1 << bit
        for position_and_turn in enumerate(path):
            postings[position_and_turn] |= 1 << bit

    def iter_children(members: int, depth: int) -> Iterator[tuple[int, tuple]]:
        # The next turn of any unassigned member identifies a posting with a non-empty intersection.
        unassigned = members & ~members_by_length[depth]
        while unassigned:
            turn = paths[_lowest_bit(unassigned)][depth]
            child_members = members & postings[depth, turn]
            unassigned ^= child_members
            yield child_members, turn

    def push_node(node: bytes, parent: bytes | None, members: int, turn: tuple) -> None:
        depth = len(stack)
        end_ids = [
            conv_ids[bit] for bit in _iter_set_bits(members & members_by_length[depth])
        ]
        row = (
            node,
            parent,
            depth,
            *turn,
            conv_ids[_lowest_bit(members)],
            members.bit_count(),
            end_ids,
        )
        stack.append((next(clock), row, iter_children(members, depth)))

    clock, stack = count(), []
    push_node(_ROOT_DIGEST, None, (1 << len(conv_ids)) - 1, (None, 0))
    while stack:
        entry_time, row, unvisited = stack[-1]
        if child := next(unvisited, None):
            members, turn = child
            push_node(
                hashlib.blake2b(row[0] + turn[0], digest_size=_DIGEST_BYTES).digest(),
                row[0],
                members,
                turn,
            )
        else:
            stack.pop()
            yield entry_time, next(clock), *row


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_bit(bitset)
        bitset &= bitset - 1


def _merge_shard_nodes(shard_nodes: DataFrame) -> DataFrame:
    """Aggregate the per-shard nodes into one row per node."""
    nodes = shard_nodes.groupBy(
        "node", "parent", "depth", "turn_digest", "n_chars"
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.size("end_ids")).alias("n_ends"),
    )
    nodes = materialize(nodes, "nodes")
    child_counts = nodes.selectExpr("parent AS node", "1 AS n_children").dropna()
    contributions = (
        _subtree_contributions(shard_nodes, nodes)
        .unionByName(child_counts, allowMissingColumns=True)
        .fillna(0)
    )
    totals = contributions.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_chars"))
    )

    # A single-member parent has the same conv_id as its child, so only shared parents need a lookup.
    shared_parents = nodes.where("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    joined = lookup(
        nodes, materialize(shared_parents, "shared-nodes"), ["parent"], salt_by="node"
    )
    joined = joined.withColumn(
        "parent_conv_id", F.expr("if(depth > 0, nvl(parent_conv_id, conv_id), NULL)")
    )
    return materialize(joined.join(totals, "node"), "trie")


def _subtree_contributions(shard_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return two rows per node and shard whose ``n_leaves`` and ``saved_chars`` sum to the node's subtree totals.

    Each node's own metrics are counted once, in the shard of its minimum member id, which also contains all its
    ancestors. A shard's contribution to a subtree is then the difference between the running sums at the exit and
    entry times of the subtree's root (the Euler tour technique).
    """
    node_metrics = nodes.selectExpr(
        "conv_id",
        "depth",
        "bigint(n_convs = n_ends) AS n_leaves",
        "(n_convs - 1) * n_chars AS saved_chars",
    )
    with_metrics = shard_nodes.join(node_metrics, ["conv_id", "depth"], "left")
    events = with_metrics.selectExpr(
        "*", "stack(2, entered, -1, left, 1) AS (time, sign)"
    )
    running_window = (
        Window.partitionBy("shard")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return events.select(
        "node",
        *(
            (
                F.sum(F.when(events.sign > 0, events[name])).over(running_window)
                * events.sign
            ).alias(name)
            for name in ("n_leaves", "saved_chars")
        ),
    )


def _map_partitions(df: DataFrame, func, schema: str) -> DataFrame:
    """Stream the rows of each partition through ``func`` as tuples, preserving their order."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_batches, schema)
