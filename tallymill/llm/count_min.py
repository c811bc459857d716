"""A distributed count-min sketch for finding keys that may occur more than once.

A key's hash selects a block and one of 32 counters in each of the block's four rows (Cormode and Muthukrishnan,
"An improved data stream summary", 2005). Counters saturate at 3; up to that limit, the minimum of a key's four
counters never underestimates its true count. Each task builds partial sketches, which are merged one chunk of
blocks (``slab``) at a time. The result is a table that scales with the keys and is never collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.texts import coalesce_batches
from tallymill.operators.joins import lookup_exploded
from tallymill.sources.scratch import materialize

# Each row of a block is a 64-bit word of packed two-bit counters.
_COUNTER_COLUMNS = [f"_counters{row}" for row in range(4)]
_SLOT_BITS = 5
_NUM_SLOTS = 2**_SLOT_BITS
_MAX_COUNT = 3

_BLOCKS_PER_CHUNK = 2**11
_CELLS_PER_CHUNK = _BLOCKS_PER_CHUNK * len(_COUNTER_COLUMNS) * _NUM_SLOTS
_TASK_SKETCH_BYTES = 2**23

# At this load factor, fewer than 0.1% of unique keys are falsely reported as duplicates.
KEYS_PER_BLOCK = 4


@dataclass(frozen=True)
class CountMinSketch:
    """A sparse count-min sketch: ``blocks`` omits blocks in which no key can have an estimate above 1."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        column: str,
        n_keys: int,
        keys_per_block: int = KEYS_PER_BLOCK,
    ) -> "CountMinSketch":
        """Build a sketch of ``column``. An inaccurate ``n_keys`` costs space or precision but never misses a duplicate."""
        n_blocks = n_keys // keys_per_block + 1
        hashed_df = keys.select(_block(column, n_blocks), _slot_hash(column))
        partial_df = hashed_df.mapInArrow(
            _build_partial_sketches, "slab bigint, counted array<int>"
        )
        schema = ", ".join(f"{name} bigint" for name in ["_block", *_COUNTER_COLUMNS])
        return cls(
            materialize(
                partial_df.groupBy("slab").applyInArrow(_merge_sketches, schema),
                "count-min",
            ),
            n_blocks,
        )

    def repeated(self, df: DataFrame, column: str, salt_by: str) -> DataFrame:
        """Return rows whose ``column`` has a count ``estimate`` of 2 or 3. Hot keys are salted using ``salt_by``."""
        joined_df = lookup_exploded(
            df.select("*", _block(column, self.n_blocks)),
            self.blocks,
            ["_block"],
            salt_by=salt_by,
        )

        def read_counter(row: int) -> Column:
            slot = (
                F.shiftright(_slot_hash(column), _SLOT_BITS * row)
                .bitwiseAND(_NUM_SLOTS - 1)
                .cast("int")
            )
            return F.call_function(
                "shiftright", F.col(_COUNTER_COLUMNS[row]), 2 * slot
            ).bitwiseAND(_MAX_COUNT)

        estimated_df = joined_df.withColumn(
            "estimate", F.least(*map(read_counter, range(len(_COUNTER_COLUMNS))))
        )
        return estimated_df.where("estimate > 1").drop("_block", *_COUNTER_COLUMNS)


def _block(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks)).alias("_block")


def _slot_hash(column: str) -> Column:
    return F.xxhash64(column, F.lit(1))


def _build_partial_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's non-zero counters grouped by chunk, each encoded as ``cell_index * 4 + count``."""
    row_indices = np.arange(len(_COUNTER_COLUMNS))
    for batch in coalesce_batches(batches, _TASK_SKETCH_BYTES):
        blocks, slot_hashes = (column.to_numpy()[:, None] for column in batch.columns)
        cells = (blocks * len(_COUNTER_COLUMNS) + row_indices) * _NUM_SLOTS + (
            slot_hashes >> _SLOT_BITS * row_indices
        ) % _NUM_SLOTS
        cells, counts = np.unique(cells, return_counts=True)
        chunk_ids, offsets = np.unique(cells // _CELLS_PER_CHUNK, return_index=True)
        encoded = (
            cells % _CELLS_PER_CHUNK * 4 + np.minimum(counts, _MAX_COUNT)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "slab": chunk_ids,
                "counted": pa.ListArray.from_arrays([*offsets, len(cells)], encoded),
            }
        )


def _merge_sketches(
    slab: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(_CELLS_PER_CHUNK, np.int64)
    for batch in batches:
        np.add.at(
            counters,
            *np.divmod(batch["counted"].flatten().to_numpy().astype(np.int64), 4),
        )
    counters = np.minimum(counters, _MAX_COUNT).reshape(
        _BLOCKS_PER_CHUNK, len(_COUNTER_COLUMNS), _NUM_SLOTS
    )
    candidate_blocks = np.flatnonzero((counters > 1).any(axis=2).all(axis=1))
    words = np.bitwise_or.reduce(
        counters[candidate_blocks] << 2 * np.arange(_NUM_SLOTS), axis=2
    )
    yield pa.record_batch(
        [slab[0].as_py() * _BLOCKS_PER_CHUNK + candidate_blocks, *words.T],
        ["_block", *_COUNTER_COLUMNS],
    )
