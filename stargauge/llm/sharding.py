"""Assign documents to shards by weighted rendezvous hashing over a tree of regions and racks."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    broadcast,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from stargauge.llm.frames import restore_input_columns, nest_input_columns
from stargauge.operators.ordering import number_rows

_CHILDREN_SCHEMA = (
    "array<array<struct<label: string, weight: double, node: int, is_full: boolean>>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. ``generation`` identifies the tree extension that added it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards. A subtree's weight is the sum of its shard weights.

    At each level, every child draws an exponentially distributed score from a hash of the key and
    its label, using its weight as the rate, and the lowest score is selected (CRUSH straw buckets;
    Weil et al., 2006). Rows are distributed in proportion to weight. A child's score is independent
    of its siblings, so reweighting only moves rows into or out of the reweighted subtrees.

    ``vacancies`` are placeholders for future shards. They are weighted and scored like shards but
    receive no rows, so filling one changes no scores and only moves rows into the new shard. In a
    region with vacancies, a shard's score is the region's score plus the amounts by which the rack
    and the shard exceed their lowest-scoring siblings. The exponential distribution is memoryless,
    so rows are still distributed in proportion to weight.
    """

    shards: Sequence[Shard]
    seed: int = 0
    vacancies: Sequence[Shard] = ()

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or min(weights) < 0:
            raise ValueError("weights must not be negative, and one must be positive")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")

    @classmethod
    def regular(
        cls, n_shards: int, racks_per_region: int = 3, rack_size: int = 4
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0, filling racks in order.

        Unused positions in the last region become vacancies, so adding one more shard only moves
        rows into that shard.
        """
        capacity = (
            ceil(n_shards / (racks_per_region * rack_size))
            * racks_per_region
            * rack_size
        )
        locations = (
            divmod(number // rack_size, racks_per_region) for number in range(capacity)
        )
        shards = [
            Shard(n, f"region-{region}", f"rack-{rack}")
            for n, (region, rack) in enumerate(locations)
        ]
        return cls(shards[:n_shards], vacancies=shards[n_shards:])

    def extended(self, *shards: Shard) -> "ShardTree":
        """Return a tree with shards added to any racks, such that rows only move to the new shards.

        The added weight is scored as a separate region, which leaves existing scores unchanged.
        """
        generation = 1 + max(shard.generation for shard in self.shards)
        regions = {shard.region for shard in self.shards}
        new_shards = [
            replace(shard, generation=generation * (shard.region in regions))
            for shard in shards
        ]
        return replace(self, shards=[*self.shards, *new_shards])

    def shard_of(self, key: Column | str) -> Column:
        """Return a column with the shard number for ``key``. Null is treated as a regular key."""

        def score_node(child: Column) -> Column:
            hash_bits = shiftrightunsigned(
                xxhash64(lit(self.seed), child["label"], key), 12
            )
            score = -log((hash_bits + 0.5) / 2.0**52) / child["weight"]
            return struct(score.alias("time"), child["node"].alias("node"))

        def select_lowest(siblings: Column) -> Column:
            return array_min(transform(siblings, score_node))

        def get_children(parent: Column) -> Column:
            return get(children, parent["node"])

        def select_child(parent: Column) -> Column:
            return parent.withField("node", select_lowest(get_children(parent))["node"])

        def accumulate_scores(parent: Column, nodes: Column) -> Column:
            def gap_to_lowest(child: Column) -> Column:
                return child["time"] - select_lowest(get_children(parent))["time"]

            scored = transform(nodes, score_node)
            return transform(
                scored, lambda c: c.withField("time", parent["time"] + gap_to_lowest(c))
            )

        def filter_full(nodes: Column, is_full: bool = True) -> Column:
            return F.filter(nodes, lambda child: child["is_full"] == is_full)

        children = from_json(lit(json.dumps(self._children())), _CHILDREN_SCHEMA)
        candidates = array_compact(array(select_lowest(filter_full(children[0]))))
        candidates = transform(transform(candidates, select_child), select_child)
        if self.vacancies:
            regions = transform(filter_full(children[0], False), score_node)
            racks = flatten(
                transform(
                    regions,
                    lambda region: accumulate_scores(region, get_children(region)),
                )
            )
            shards = flatten(
                transform(
                    racks,
                    lambda rack: accumulate_scores(
                        rack, filter_full(get_children(rack))
                    ),
                )
            )
            candidates = concat(candidates, shards)
        return array_min(candidates)["node"]

    def _children(self) -> list[list[dict]]:
        """Return the tree's adjacency list, root first. A leaf's ``node`` is its shard number."""
        weights = defaultdict(lambda: defaultdict(float))
        paths_with_vacancies = set()
        for index, shard in enumerate([*self.shards, *self.vacancies]):
            path = ((shard.region, shard.generation), shard.rack, shard.number)
            for depth in range(len(path) if shard.weight else 0):
                weights[path[:depth]][path[: depth + 1]] += shard.weight
                if index >= len(self.shards):
                    paths_with_vacancies.add(path[: depth + 1])
        node_ids = {path: node_id for node_id, path in enumerate(weights)}

        def build_node(path: tuple, weight: float) -> dict:
            node = node_ids.get(path, path[-1])
            is_full = path not in paths_with_vacancies
            return {
                "label": json.dumps(path),
                "weight": weight,
                "node": node,
                "is_full": is_full,
            }

        return [
            [build_node(*child) for child in children.items()]
            for children in weights.values()
        ]


def assign_shards(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless 0-based index within its shard in key order.

    Assignment depends only on the key, so texts may be null or of any length. Rows with equal keys,
    including null, get the same shard and consecutive slots. Slots come from a range-partitioned
    sort, so a whole shard never has to be processed by a single task.

    Empty input produces empty output. Other columns pass through unless an output column has the
    same name.
    """
    sharded_df = nest_input_columns(
        docs, tree.shard_of(key).alias("shard"), col(key).alias("key")
    )
    numbered_df = number_rows(sharded_df, ["shard", "key"]).rows
    # Safe to broadcast: one row per shard.
    shard_starts_df = broadcast(
        numbered_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slotted_df = numbered_df.join(shard_starts_df, "shard").withColumn(
        "slot", expr("position - first")
    )
    return restore_input_columns(slotted_df, "shard", "slot")
