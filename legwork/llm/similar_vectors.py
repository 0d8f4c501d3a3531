"""Find near-duplicate embeddings with iterative quantisation (Gong and Lazebnik, 2011) and multi-index hashing.

Learned rotations map each vector to a balanced binary code. The code is split into substrings, each the
key of one hash table (Norouzi, Punjani and Fleet, 2012). Learned bits group vectors by topic, so they
discriminate poorly within a topic. Vectors that share a key are therefore filtered by the Hamming distance
of a sketch whose size is fixed regardless of bucket size, and then verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import to_binary_array, concat_ranges
from legwork.llm.close_codes import close_groups, compute_hamming_radius
from legwork.llm.corpus import collect_bounded_sample, deterministic_rand, numbered
from legwork.llm.links import BLOCK_ITEMS, group_sizes, link_duplicates
from legwork.runtime.scratch import materialize

_BITS_PER_ROTATION = 128
_ALTERNATIONS = 30
_MAX_TABLES = 256
_PROBES = 4000
_VECTORS_PER_BUCKET = 2
_SKETCH_BITS = 1024
_KEY_STEP = 6
_MAX_KEY_BITS = 54
_ROWS_PER_BATCH = 1024
# Shuffling and sorting one hash table entry takes about as long as this many sketch comparisons.
_ENTRY_COST = 200


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).smallest_subnormal
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), tiny)


def _to_unit_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return L2-normalised rows of `dimension` doubles. Shorter vectors are zero-padded; longer ones wrap around."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (lengths != dimension).any():
        flat_indices = (
            np.repeat(np.arange(len(lengths)), lengths) * dimension
            + concat_ranges(0, lengths) % dimension
        )
        values = np.bincount(flat_indices, values, len(lengths) * dimension)
    return _l2_normalise(values.reshape(-1, dimension))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that moves centred `points` close to the vertices of the binary hypercube.

    Alternates between assigning points to their nearest vertices and solving the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0].astype(
        points.dtype
    )
    for _ in range(_ALTERNATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class Quantiser:
    """Parameters for encoding a vector as `tables` keys of `key_bits` bits each, plus a SimHash sketch.

    The sketch records which side of each random hyperplane in `planes` the vector lies on. Vectors whose
    sketches differ in more than `radius` bits are not candidates.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    planes: np.ndarray
    radius: int

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in each table. Keys never collide across tables."""
        bits = ((unit_vectors - self.centre) @ self.projection > 0).reshape(
            len(unit_vectors), self.tables, -1
        )
        return bits @ (1 << np.arange(self.key_bits)) * _MAX_TABLES + np.arange(
            self.tables
        )


def _generate_probe_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with cosine similarity exactly `threshold` by rotating one sampled vector towards another."""
    origins, targets = sample[rng.integers(len(sample), size=(2, _PROBES))]
    targets = targets + 1e-3 * rng.standard_normal(targets.shape)
    orthogonal = _l2_normalise(
        targets - (targets * origins).sum(axis=1, keepdims=True) * origins
    )
    return origins, threshold * origins + math.sqrt(1 - threshold**2) * orthogonal


def _random_planes(dimension: int, rng: np.random.Generator) -> np.ndarray:
    """Draw hyperplane normals in orthogonal blocks. Each plane separates two vectors with probability angle / pi."""
    width = min(dimension, _SKETCH_BITS)
    blocks = np.linalg.qr(
        rng.standard_normal((math.ceil(_SKETCH_BITS / width), dimension, width))
    )[0]
    return np.hstack(blocks)[:, :_SKETCH_BITS]


def fit_quantiser(
    sample: np.ndarray, n_vectors: int, threshold: float, target_recall: float
) -> Quantiser:
    """Fit a quantiser for `n_vectors` vectors on an L2-normalised `sample` of them.

    Rotations, and therefore tables, are added until `target_recall` of the probe pairs share a key. The key length
    starts at the logarithm of `n_vectors`. If the sample's buckets are still too large, keys are lengthened as long
    as the comparisons saved outweigh the cost of the extra tables. If too many tables are needed, keys are
    shortened instead. A sample that no key can partition, such as a single vector, falls back to one bucket and
    relies on sketch filtering.
    """
    rng = np.random.default_rng(0)
    centre = sample.mean(axis=0)
    centred = sample - centre
    pca_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    points = (centred @ pca_axes).astype(np.float32)
    origins, neighbours = (
        probes - centre for probes in _generate_probe_pairs(sample, threshold, rng)
    )
    flip_prob = math.acos(threshold) / math.pi
    radius = compute_hamming_radius(
        np.array([1 - flip_prob, flip_prob]), _SKETCH_BITS, (1 - target_recall) / 10
    )
    planes = _random_planes(len(centre), rng)
    rotations = []
    bit_flips = []

    def build_quantiser(key_bits: int) -> Quantiser | None:
        shares_key = np.zeros(_PROBES, bool)
        for end in range(key_bits, _MAX_TABLES * key_bits + 1, key_bits):
            while len(bit_flips) < end:
                rotations.append(pca_axes @ learn_rotation(points, rng))
                bit_flips.extend(
                    (
                        (origins @ rotations[-1] > 0)
                        != (neighbours @ rotations[-1] > 0)
                    ).T
                )
            shares_key |= ~np.any(bit_flips[end - key_bits : end], axis=0)
            if shares_key.mean() >= target_recall:
                return Quantiser(
                    centre, np.hstack(rotations)[:, :end], key_bits, planes, radius
                )
        return None

    def estimate_cost(quantiser: Quantiser) -> float:
        """Estimate the cost per vector, measured in sketch comparisons."""
        sizes = np.unique(quantiser.keys(sample), return_counts=True)[1]
        return (
            quantiser.tables * _ENTRY_COST
            + n_vectors * (sizes * (sizes - 1)).sum() / len(sample) ** 2
        )

    initial_key_bits = max(1, math.ceil(math.log2(n_vectors / _VECTORS_PER_BUCKET)))
    if not (
        best := next(
            filter(None, map(build_quantiser, range(initial_key_bits, 0, -1))), None
        )
    ):
        return Quantiser(centre, np.zeros((len(centre), 1)), 1, planes, radius)
    while (
        estimate_cost(best) > 2 * best.tables * _ENTRY_COST
        and best.key_bits + _KEY_STEP <= _MAX_KEY_BITS
    ):
        if not (
            candidate := build_quantiser(best.key_bits + _KEY_STEP)
        ) or estimate_cost(candidate) >= estimate_cost(best):
            break
        best = candidate
    return best


def _encode(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            unit_vectors = _to_unit_vectors(chunk["vector"], len(quantiser.centre))
            buckets = pa.FixedSizeListArray.from_arrays(
                quantiser.keys(unit_vectors).ravel(), quantiser.tables
            )
            code = to_binary_array(
                np.packbits(unit_vectors @ quantiser.planes > 0, axis=1)
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "code": code,
                    "buckets": buckets.cast(pa.list_(pa.int64())),
                }
            )


def _find_candidates(items: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Return `group, node` for vectors that share a bucket and whose sketches are within the Hamming radius."""
    encoded = items.select("node", "vector").mapInArrow(
        lambda batches: _encode(batches, quantiser),
        "node long, code binary, buckets array<long>",
    )
    entries = materialize(encoded).selectExpr(
        "explode(buckets) AS bucket", "node", "code"
    )
    return close_groups(entries, quantiser.radius).drop("times")


def _sample_unit_vectors(items: DataFrame, max_sample: int) -> np.ndarray:
    """Sample up to `max_sample` distinct vectors of the most common dimension and L2-normalise them."""
    most_common = (
        items.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.ones((1, 1))
    dimension, count = most_common
    eligible = items.filter(F.size("vector") == dimension).select(
        "vector", deterministic_rand("digest").alias("lot")
    )
    vectors = collect_bounded_sample(
        eligible.filter(F.col("lot") < (2 * max_sample + 100) / count), max_sample
    )["vector"]
    return _to_unit_vectors(vectors.combine_chunks(), dimension)


def link_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.995,
    max_sample: int = 4096,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster near-duplicate `vec_id, embedding` rows and return `vec_id, n_links, component_id, kept` for each.

    Two rows are linked if the index finds them and their double-precision cosine similarity is at least
    `threshold`. The index is fitted on at most `max_sample` vectors, covers all vectors, and is sized to find
    `target_recall` of the pairs exactly at the threshold. Identical vectors, and therefore duplicate rows, are
    always linked. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked, and neither are vectors of different dimensions.

    `component_id` is the smallest `vec_id` in the connected component, null only if all its ids are null, and
    `kept` is true if it equals the row's own id. Other columns are ignored, and empty input returns no rows.
    """
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    members = numbered(
        embeddings.select(
            F.struct(F.isnull("vec_id").alias("unnamed"), "vec_id").alias("key"),
            F.when(is_valid, F.unhex(F.sha2(vector.cast("string"), 256))).alias(
                "digest"
            ),
            vector.alias("vector"),
        ),
        "row",
    )
    items = numbered(
        members.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct("key", "row")).alias("first"),
            F.first("vector").alias("vector"),
        )
        .withColumn("n_bytes", 8 * F.size("vector")),
        "node",
    )
    quantiser = fit_quantiser(
        _sample_unit_vectors(items, max_sample),
        max(items.count(), 1),
        threshold,
        target_recall,
    )
    candidates = _find_candidates(items, quantiser)

    def verify_cosine(
        vectors: pa.ListArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        lengths = vectors.value_lengths().to_numpy()
        unit_vectors = _to_unit_vectors(vectors, lengths.max())
        return (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            lengths[left, None] == lengths[right]
        )

    linked = link_duplicates(
        members.drop("vector"),
        items,
        candidates,
        group_sizes(candidates),
        lambda requested: items.selectExpr("node", "vector AS content").join(
            requested.select("node"), "node", "left_semi"
        ),
        verify_cosine,
        block_items,
    )
    return linked.selectExpr(
        "key.vec_id",
        "n_links",
        "bigint(leader.vec_id) AS component_id",
        "key.vec_id <=> leader.vec_id AS kept",
    )
