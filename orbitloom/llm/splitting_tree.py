"""Assign blocks from multiple sources to shards as a global shuffle would, without performing one.

If all blocks were shuffled and split in two, the per-source counts in the first part would follow a multivariate
hypergeometric distribution. A binary tree samples those counts for the lower half of the shards, then recurses
into each half down to single shards. Each source's blocks occupy numbered *slots*. A node assigns a prefix of its
slots to its left child and the rest to its right child, so all quotas are met exactly and no slot is reused.
A keyed permutation then maps each slot to a block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from orbitloom.llm.arrays import GOLDEN_GAMMA, mix64
from orbitloom.operators.skew import repartition_across_cores

# NumPy's hypergeometric sampler requires fewer than a billion items.
MAX_BLOCKS = 999_999_999

_NODE_SCHEMA = (
    "low BIGINT, high BIGINT, source_no BIGINT, first_slot BIGINT, slots BIGINT"
)
_FEISTEL_ROUNDS = 4


def permute(slots: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each slot through a pseudorandom permutation of `[0, size)` determined by its key.

    Uses a Feistel network over the next larger power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = slots.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN_GAMMA)
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class SplittingTree:
    """Distributes `blocks` blocks across `shards` shards whose sizes differ by at most one.

    A node's random state depends only on the seed and its shard range, so any task can process any node.
    Each node stores three integers per source, regardless of source size. Each Spark stage expands
    `levels_per_stage` levels.
    """

    blocks: int
    shards: int
    seed: int
    levels_per_stage: int = 6

    def _split(
        self, low: int, high: int, quotas: np.ndarray, levels: int
    ) -> Iterator[pa.Table]:
        """Yield the nodes after splitting shards `[low, high)` up to `levels` deep. A quota is (source, first slot, count)."""
        sources, first_slots, slot_counts = quotas[:, quotas[2] > 0]
        if not levels or high - low == 1:
            shard_bounds = {
                "low": np.full(len(slot_counts), low),
                "high": np.full(len(slot_counts), high),
            }
            yield pa.table(
                shard_bounds
                | {
                    "source_no": sources,
                    "first_slot": first_slots,
                    "slots": slot_counts,
                }
            )
            return
        middle = (low + high) // 2
        left_capacity = (
            self.blocks * middle // self.shards - self.blocks * low // self.shards
        )
        left_counts = np.random.default_rng(
            [self.seed, low, high]
        ).multivariate_hypergeometric(slot_counts, left_capacity)
        yield from self._split(
            low, middle, np.stack([sources, first_slots, left_counts]), levels - 1
        )
        yield from self._split(
            middle,
            high,
            np.stack([sources, first_slots + left_counts, slot_counts - left_counts]),
            levels - 1,
        )

    def shard_quotas(self, quotas: DataFrame) -> DataFrame:
        """Split each `source_no`'s block `quota` into a range of `slots` slots from `first_slot` per `shard`."""

        def expand_node(node: pa.Table) -> pa.Table:
            node = node.sort_by("source_no")
            node_quotas = np.stack(
                [node[name].to_numpy() for name in ("source_no", "first_slot", "slots")]
            )
            low = node["low"][0].as_py()
            high = node["high"][0].as_py()
            return pa.concat_tables(
                self._split(low, high, node_quotas, self.levels_per_stage)
            )

        root_bounds = "0L AS low", f"{self.shards}L AS high"
        nodes = quotas.selectExpr(
            *root_bounds, "source_no", "0L AS first_slot", "quota AS slots"
        )
        for _ in range(0, (self.shards - 1).bit_length(), self.levels_per_stage):
            nodes = (
                repartition_across_cores(nodes, "low")
                .groupBy("low")
                .applyInArrow(expand_node, _NODE_SCHEMA)
            )
        return nodes.select(
            col("low").alias("shard"), "source_no", "first_slot", "slots"
        )

    def place_blocks(self, quotas: DataFrame) -> DataFrame:
        """Assign a `shard` to every `block` in `[0, quota)` for each `source_no`."""

        def map_slots_to_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots, sizes, keys = (
                    batch[name].to_numpy() for name in ("slot", "quota", "key")
                )
                blocks = permute(slots, sizes, keys.view(np.uint64))
                yield batch.select(["shard", "source_no"]).append_column(
                    "block", pa.array(blocks)
                )

        allocations = (
            self.shard_quotas(quotas)
            .join(quotas.select("source_no", "quota"), "source_no")
            .filter("slots > 0")
        )
        slot = explode(
            sequence("first_slot", col("first_slot") + col("slots") - 1)
        ).alias("slot")
        key = xxhash64(lit(self.seed), "source_no").alias("key")
        slots = repartition_across_cores(allocations).select(
            "shard", "source_no", "quota", key, slot
        )
        return slots.mapInArrow(
            map_slots_to_blocks, "shard BIGINT, source_no BIGINT, block BIGINT"
        )
