"""Candidate filtering within index buckets by Hamming distance on short binary codes, before content is fetched.

The output is candidate groups: one per cluster of close codes, and one per close pair outside any cluster.
The number of exact comparisons therefore scales with the number of close pairs rather than with bucket size.

Oversized buckets are salted into random sub-buckets (`lane`). An item close to much of its sub-bucket is close to much
of the bucket, and all such items form one core group. The rest are compared with the whole bucket, tile by tile.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import flat_bytes, mix64, rebatch_by_group
from legwork.llm.links import connected_component_labels
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, repartition_across_tasks

ITEMS_PER_SALT = 256

# A set of items counts as a cluster if one in this many of its pairs is close, or if it has this many close pairs per item.
_DENSITY = 8
_GROUPS_SCHEMA = "group long, node long"
_MARKED_SCHEMA = "bucket long, node long, code binary, in_core boolean"


def compute_hamming_radius(
    distance_pmf: np.ndarray, num_parts: int, miss_probability: float
) -> int:
    """Return the distance exceeded with at most `miss_probability`, if each part differs by n bits with probability `distance_pmf[n]`."""
    tail_probabilities = np.cumsum(
        reduce(np.convolve, [distance_pmf] * num_parts)[::-1]
    )
    return int(np.count_nonzero(tail_probabilities > miss_probability)) - 1


def _codes_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return flat_bytes(batch["code"])[0].view(np.uint64).reshape(len(batch), -1)


def _find_close_pairs(
    codes: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the row pairs whose codes differ by at most `radius` bits, within each group delimited by `offsets`."""
    group_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(codes))
    pairs = [np.zeros((2, 0), int)]
    for gap in range(1, np.diff(offsets).max()):
        rows = rows[rows + gap < group_ends[rows]]
        matches = rows[
            np.bitwise_count(codes[rows] ^ codes[rows + gap]).sum(axis=1) <= radius
        ]
        pairs.append(np.stack([matches, matches + gap]))
    return np.hstack(pairs)


def _pairs_to_groups(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Build groups that cover the close pairs. A group's id is a hash of its members, so it is stable across buckets."""
    roots = connected_component_labels(len(nodes), src, dst)
    sizes, pair_counts = (
        np.bincount(labels, minlength=len(nodes)) for labels in (roots, roots[src])
    )
    in_cluster = (pair_counts >= sizes * np.minimum(sizes / _DENSITY, _DENSITY))[roots]
    node_hashes = mix64(nodes.astype(np.uint64) + 1)
    component_hashes = np.zeros(len(nodes), np.uint64)
    np.add.at(component_hashes, roots, node_hashes)
    src, dst = src[~in_cluster[src]], dst[~in_cluster[src]]
    group_ids = np.concatenate(
        [
            component_hashes[roots[in_cluster]],
            *[node_hashes[src] + node_hashes[dst]] * 2,
        ]
    ).view(np.int64)
    return pa.record_batch(
        {
            "group": group_ids,
            "node": np.concatenate([nodes[in_cluster], nodes[src], nodes[dst]]),
        }
    )


def _find_bucket_candidates(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "lane"):
        yield _pairs_to_groups(
            batch["node"].to_numpy(),
            *_find_close_pairs(_codes_as_uint64(batch), offsets, radius),
        )


def _mark_core(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "lane"):
        degrees = np.bincount(
            _find_close_pairs(_codes_as_uint64(batch), offsets, radius).ravel(),
            minlength=len(batch),
        )
        in_core = _DENSITY * degrees >= np.repeat(np.diff(offsets), np.diff(offsets))
        yield batch.select(["bucket", "node", "code"]).append_column(
            "in_core", pa.array(in_core)
        )


def _find_tile_candidates(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "lane"):
        for tile in (batch[start:end] for start, end in zip(offsets, offsets[1:])):
            nodes, is_probe, in_core = (
                tile[name].to_numpy(zero_copy_only=False)
                for name in ("node", "asks", "in_core")
            )
            left = np.flatnonzero(is_probe)
            right = np.flatnonzero(~is_probe)
            distances = np.zeros((len(left), len(right)), np.uint16)
            for word in _codes_as_uint64(tile).T:
                distances += np.bitwise_count(word[left, None] ^ word[right])
            left_matches, right_matches = np.nonzero(
                (distances <= radius)
                & ((nodes[left, None] < nodes[right]) | in_core[right])
            )
            unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
            yield _pairs_to_groups(
                unique_nodes,
                node_indices[left[left_matches]],
                node_indices[right[right_matches]],
            )


def close_groups(
    entries: DataFrame, radius: int, lane_items: int = ITEMS_PER_SALT
) -> DataFrame:
    """Return materialized `group, node, times` rows. Any two entries in one bucket within `radius` bits share a group.

    `entries` has columns `bucket, node, code`, with codes made of whole 64-bit words, and is scanned up to three times.
    `times` counts how often a group was found. `lane_items` limits the pairs per task without affecting the close pairs.
    """

    def map_groups(
        df: DataFrame, key_expr: str, func: Callable, schema: str = _GROUPS_SCHEMA
    ) -> DataFrame:
        partitioned = repartition_across_tasks(
            df.withColumn("lane", F.expr(key_expr)), "lane"
        ).sortWithinPartitions("lane", "node")
        return partitioned.mapInArrow(partial(func, radius=radius), schema)

    hot_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > lane_items)
    )
    if hot_buckets.isEmpty():
        candidates = map_groups(entries, "bucket", _find_bucket_candidates)
    else:
        hot_buckets = broadcast_if_small(hot_buckets)
        salted_key = (
            f"xxhash64(bucket, pmod(xxhash64(node), ceil(count / {lane_items})))"
        )
        marked_entries = materialize(
            map_groups(
                entries.join(hot_buckets, "bucket"),
                salted_key,
                _mark_core,
                _MARKED_SCHEMA,
            )
        )
        candidates = (
            map_groups(
                entries.join(hot_buckets, "bucket", "left_anti"),
                "bucket",
                _find_bucket_candidates,
            )
            .union(
                marked_entries.filter("in_core").selectExpr("xxhash64(bucket)", "node")
            )
            .union(
                map_groups(
                    _replicate_to_tiles(marked_entries, 2 * lane_items),
                    "xxhash64(bucket, line, column)",
                    _find_tile_candidates,
                )
            )
        )
    return materialize(
        candidates.groupBy("group", "node").agg(F.count("*").alias("times"))
    )


def _replicate_to_tiles(marked_entries: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each item down one column of its bucket's tile grid, and non-core items across one row as probes (`asks`)."""
    grid = marked_entries.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("in_core")) / tile_size).alias("lines"),
        F.ceil(F.count("*") / tile_size).alias("columns"),
    )
    items = marked_entries.join(
        broadcast_if_small(materialize(grid.filter("lines > 0"))), "bucket"
    )
    hash_expr = "pmod(xxhash64(node), {0}s) AS {0}".format
    explode_expr = "explode(sequence(0, {0}s - 1)) AS {0}".format
    probes = items.filter("NOT in_core").selectExpr(
        *marked_entries.columns,
        "true AS asks",
        hash_expr("line"),
        explode_expr("column"),
    )
    return probes.union(
        items.selectExpr(
            *marked_entries.columns, "false", explode_expr("line"), hash_expr("column")
        )
    )
