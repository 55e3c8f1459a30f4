"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential variate from a hash of the row's key and its own name, with rate
equal to its weight, and the smallest draw is selected (Weil et al., "CRUSH", 2006). A child's draw is independent
of its siblings' weights, so a row never moves between two subtrees whose weights are unchanged.
"""

import hashlib
import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.barriers import let
from counterpart.functions.literals import nested_literal
from counterpart.functions.names import column, quote_all
from counterpart.operators.ordering import number_rows

_LEVEL_TYPE = "array<array<struct<seed: bigint, weight: double, target: int>>>"
_MANTISSA_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. ``generation`` identifies the expansion that added it (0 for initial shards)."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. The weight of a rack or region is the sum of its shards' weights."""

    shards: Sequence[Shard]

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("two shards have the same number")
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0 in rack order."""
        locations = [
            (f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks_per_region)
        ]
        numbers = range(len(locations) * shards_per_rack)
        return cls(
            [Shard(number, *locations[number // shards_per_rack]) for number in numbers]
        )

    def expanded(self, *new_shards: Shard) -> "ShardTree":
        """Return a tree with ``new_shards`` added. Rows move from all existing shards to the new ones only.

        Simply raising a region's weight would also move rows into its existing shards. The added weight therefore
        gets a separate draw for that region, and the rows it selects are routed only to the new shards.
        """
        generation = 1 + max(shard.generation for shard in self.shards)
        return ShardTree(
            [
                *self.shards,
                *(replace(shard, generation=generation) for shard in new_shards),
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the key's shard number. Keys are hashed as strings, so widening an integer type moves no rows."""

        def traverse(key_hash: Column) -> Column:
            node = F.lit(0)
            for level in self._levels():
                node = _select_child(nested_literal(level, _LEVEL_TYPE)[node], key_hash)
            return node

        return let(F.xxhash64(key.cast("string")), traverse)

    def _levels(self) -> list[list[list[dict]]]:
        """Return each level's nodes grouped by parent. ``target`` is a node index, or the shard number for a leaf."""
        weights = defaultdict(list)
        for shard in self.shards:
            path = ((shard.region, shard.generation), shard.rack, shard.number)
            for depth in (1, 2, 3) if shard.weight else ():
                weights[path[:depth]].append(shard.weight)
        levels, parents = [], [()]
        for depth in (1, 2, 3):
            nodes = sorted(path for path in weights if len(path) == depth)
            children = {parent: [] for parent in parents}
            for index, path in enumerate(nodes):
                target = path[-1] if depth == 3 else index
                children[path[:-1]].append(
                    {
                        "seed": _seed(path),
                        "weight": math.fsum(weights[path]),
                        "target": target,
                    }
                )
            levels.append(list(children.values()))
            parents = nodes
        return levels


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous, zero-based row number within the shard.

    Slots are ordered by key hash, so a shard is read in a shuffled but deterministic order. They are computed over
    range partitions rather than in one task per shard. Null keys are treated like any other key. Rows with equal
    keys share a shard and get consecutive slots.
    """
    sharded_df = df.select(
        F.struct(*quote_all(df.columns)).alias("row"),
        tree.shard_of(column(key)).alias("shard"),
        F.xxhash64(column(key).cast("string")).alias("shuffled"),
        column(key).alias("key"),
    )
    numbered_df = number_rows(
        sharded_df, ["shard"], ["shuffled", "key"], "slot", first=0
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered_df.select(*passthrough_cols, "shard", "slot")


def _seed(path: tuple) -> int:
    return int.from_bytes(
        hashlib.sha256(json.dumps(path).encode()).digest()[:8], signed=True
    )


def _select_child(children: Column, key_hash: Column) -> Column:
    def draw_exponential(child: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(key_hash, child["seed"]), 64 - _MANTISSA_BITS
        )
        variate = -F.log((bits + 0.5) / float(1 << _MANTISSA_BITS)) / child["weight"]
        return F.struct(variate.alias("wait"), child["target"].alias("target"))

    return F.array_min(F.transform(children, draw_exponential))["target"]
