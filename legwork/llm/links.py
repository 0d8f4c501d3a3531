"""Verify candidate duplicates and find their connected components without materializing all pairs.

An index proposes overlapping groups of items that may be similar. Each item is assigned to one
bounded-size block in its largest group. A tile is a pair of blocks that co-occur in some group, and one
task compares its items exactly. Each pair of items is compared in at most one tile, so each link is
counted once. A tile returns only each item's link count and one edge of a spanning forest.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import rebatch_by_group
from legwork.llm.corpus import skew_join
from legwork.operators.graphs import connected_components
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, repartition_across_tasks

BLOCK_ITEMS = 512
BLOCK_BYTES = 2**22
_BLOCKS_PER_LIST = 256

# Takes contents and left and right indices into them. Returns a left-by-right boolean matrix of matches.
Compare = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def connected_component_labels(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of `count` nodes with the smallest node in its component, given edges from `src` to `dst`."""
    labels = np.arange(count)
    while (unmerged := labels[src] != labels[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != (compressed := labels[labels])).any():
            labels = compressed
    return labels


def group_sizes(candidates: DataFrame) -> DataFrame:
    """Materialize `group, size` for the groups with more than one item."""
    return materialize(
        candidates.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )


def _itineraries(
    items: DataFrame, candidates: DataFrame, groups: DataFrame, block_items: int
) -> DataFrame:
    """Return `node, size, first, block, partners`: each candidate's block and the blocks to compare it with."""
    capacity = f"greatest(1, least({block_items}, shiftright({BLOCK_BYTES}, int(ceil(log2(n_bytes + 1))))))"
    assignments = materialize(
        skew_join(candidates, groups, "group")
        .groupBy("node")
        .agg(
            F.max(F.struct("size", "group")).alias("home"),
            F.collect_list("group").alias("groups"),
        )
        .join(
            items.selectExpr(
                "node",
                "size",
                "first",
                "xxhash64(digest) AS lot",
                f"{capacity} AS room",
            ),
            "node",
        )
        .selectExpr(
            "node",
            "size",
            "first",
            "groups",
            "xxhash64(home.group, room, pmod(lot, ceil(home.size / room))) AS block",
        )
    )
    num_salts = (groups.agg(F.max("size")).first()[0] or 0) // (
        block_items * _BLOCKS_PER_LIST
    ) + 1
    members = assignments.selectExpr(
        "struct(node, size, first, block) AS item", "explode(groups) AS group"
    )
    salted_groups = members.groupBy(
        "group", F.pmod("item.block", F.lit(num_salts)).alias("lane")
    )
    block_lists = materialize(
        salted_groups.agg(F.collect_set("item.block").alias("blocks")).join(
            groups, "group"
        )
    )
    return materialize(
        skew_join(members, block_lists, "group")
        .groupBy("item", "lane")
        .agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("partners"))
        .select("item.*", "partners")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], compare: Compare
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "low", "high"):
        nodes, sizes, blocks, low, high = (
            batch[name].to_numpy() for name in ("node", "size", "block", "low", "high")
        )
        contents = batch["content"]
        link_counts = np.zeros(len(nodes), np.int64)
        roots = nodes.copy()
        for tile in map(slice, offsets[:-1].tolist(), offsets[1:].tolist()):
            left = np.flatnonzero(blocks[tile] == low[tile])
            right = np.flatnonzero(blocks[tile] == high[tile])
            matches = compare(contents[tile], left, right)
            src, dst = np.nonzero(
                np.triu(matches, 1) if low[tile.start] == high[tile.start] else matches
            )
            src, dst = left[src], right[dst]
            np.add.at(link_counts[tile], src, sizes[tile][dst])
            np.add.at(link_counts[tile], dst, sizes[tile][src])
            roots[tile] = nodes[tile][
                connected_component_labels(tile.stop - tile.start, src, dst)
            ]
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)


def _find_components(items: DataFrame, verified: DataFrame) -> DataFrame:
    """Return `node, links, leader` for the linked items. `leader` is the minimum `first` in the component."""
    forest = (
        verified.filter("node != root")
        .selectExpr("0L AS city_id", "node AS source", "root AS target")
        .distinct()
    )
    linked = materialize(
        connected_components(forest)
        .join(verified.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(items.select("node", "first"), "node")
    )
    leaders = materialize(
        linked.groupBy("component").agg(
            F.min("first").alias("leader"), F.count("*").alias("size")
        )
    )
    return skew_join(linked, leaders, "component").select("node", "links", "leader")


def link_duplicates(
    members: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    groups: DataFrame,
    fetch_content: Callable[[DataFrame], DataFrame],
    compare: Compare,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return `key, n_links, leader, kept` for each row of `members`. `leader` is the minimum key in its component.

    - `members`: `key, row, digest`, the input rows. Equal digests are exact duplicates; null digests never match.
    - `items`: `node, digest, size, first, n_bytes` for each digest. `first` is its minimum `key, row`.
    - `candidates`: `group, node` as proposed by the index. `groups` holds their `group_sizes`.
    - `fetch_content`: given the `node, key` of the items to compare, returns one row of `node, content` for each.
    """
    assignments = _itineraries(items, candidates, groups, block_items)
    tiles = (
        assignments.join(
            fetch_content(broadcast_if_small(assignments.select("node", "first.key"))),
            "node",
        )
        .selectExpr("*", "explode(partners) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .select("low", "high", "block", "node", "size", "content")
    )
    verified = materialize(
        repartition_across_tasks(tiles, "low", "high")
        .sortWithinPartitions("low", "high", "node")
        .mapInArrow(
            lambda batches: _compare_tiles(batches, compare),
            "node long, links long, root long",
        )
    )
    digest_results = materialize(
        items.join(_find_components(items, verified), "node", "left").selectExpr(
            "digest",
            "size",
            "size - 1 + coalesce(links, 0) AS n_links",
            "coalesce(leader, first) AS leader",
        )
    )
    member_results = skew_join(
        members.filter("digest IS NOT NULL"), digest_results, "digest"
    )
    return member_results.selectExpr(
        "key", "n_links", "leader.key AS leader", "row = leader.row AS kept"
    ).union(members.filter("digest IS NULL").selectExpr("key", "0L", "key", "true"))
