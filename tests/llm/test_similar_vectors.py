import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from legwork.llm import queries, similar_vectors
from tests.llm.corpora import find_connected_components
from tests.support import collect_rows


def make_embeddings_df(spark, pairs):
    df = spark.createDataFrame(list(pairs), "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", "NULL AS label", "'x' AS vector", "'x' AS key", "'x' AS row", "'x' AS kept"
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    vectors, noise = l2_normalize(vectors), rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_clusters(vectors: np.ndarray, ids: list | None = None) -> list[tuple]:
    return find_connected_components(
        ids or list(range(len(vectors))),
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95).tolist(),
    )


@pytest.mark.parametrize("dimension, shift", [(64, 0), (200, 1.5)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension, shift):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1000, dimension)) + shift
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors, rng.uniform(0.945, 0.96, 1000), rng),
        ]
    )
    linked_df = similar_vectors.link_near_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), max_sample=500
    )
    actual = np.array(collect_rows(linked_df, "vec_id", "n_links"))[:, 1]
    expected = np.array(brute_force_clusters(vectors))[:, 1]
    assert (actual <= expected).all() and 1000 < expected.sum() < 1600
    assert actual.sum() >= 0.97 * expected.sum()


def test_link_counts_are_exact_for_dense_duplicate_cluster(spark, as_if_large):
    rng = np.random.default_rng(2)
    cluster = rotate_vectors(np.ones((500, 64)), rng.uniform(0.9995, 1, 500), rng)
    vectors = rng.permutation(
        np.vstack([cluster, cluster[[0] * 100], rng.standard_normal((900, 64))])
    )
    linked_df = similar_vectors.link_near_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), block_items=40
    )
    assert collect_rows(
        linked_df, "vec_id", "n_links", "component_id"
    ) == brute_force_clusters(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
    ]
    linked_df = similar_vectors.link_near_duplicates(
        make_embeddings_df(spark, [*enumerate(invalid_vectors * 2), *valid_rows])
    )
    assert collect_rows(linked_df) == [
        *((n, 0, n, True) for n in range(12)),
        *[
            (20, 2, 20, True),
            (20, 2, 20, True),
            (22, 0, 22, True),
            (23, 0, 23, True),
            (None, 2, 20, False),
        ],
    ]
    assert (
        similar_vectors.link_near_duplicates(make_embeddings_df(spark, [])).count() == 0
    )


def test_learned_rotation_is_balanced_and_quantizes_better_than_random():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.2, 2, 16)
    rotation = similar_vectors.learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-9)
    assert (
        np.abs(points @ rotation).sum() > 1.01 * np.abs(points @ random_rotation).sum()
    )
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_clusters(np.array(table["embedding"]), table["vec_id"])
    assert collect_rows(queries.embedding_near_duplicates(spark, data_dir)) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_comparisons_scale_near_linearly_for_loosely_clustered_vectors(
    spark, comparisons
):
    rng = np.random.default_rng(4)
    centroids = l2_normalize(rng.standard_normal((3, 64)))
    for count in (3000, 6000):
        base_vectors = rotate_vectors(
            centroids[np.arange(count) % 3], np.full(count, 0.87), rng
        )
        vectors = np.vstack(
            [
                base_vectors,
                rotate_vectors(
                    base_vectors[: count // 5], np.full(count // 5, 0.96), rng
                ),
            ]
        )
        linked_df = similar_vectors.link_near_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist()))
        )
        assert linked_df.filter("n_links > 0").count() >= 0.97 * 2 * count // 5
    assert comparisons[1] < 3 * comparisons[0] and comparisons[1] < 6000**2 / 1000


def test_query_links_pairs_just_above_threshold_but_not_below(spark, tmp_path):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((200, 64))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors, np.tile([0.950001, 0.949999], 100), rng),
        ]
    )
    make_embeddings_df(spark, enumerate(vectors.tolist())).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    linked_rows = {
        row
        for row in collect_rows(queries.embedding_near_duplicates(spark, str(tmp_path)))
        if row[1]
    }
    assert (
        linked_rows
        <= {(*row, row[0] == row[2]) for row in brute_force_clusters(vectors)}
        and len(linked_rows) >= 190
    )
