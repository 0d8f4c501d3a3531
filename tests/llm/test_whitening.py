import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from legwork.llm import queries, whitening
from legwork.runtime.scratch import materialize
from tests.support import collect_rows


def make_embedding_table(vectors: list, ids: list | None = None) -> pa.Table:
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def make_embeddings_df(spark, vectors: list):
    conflicting_cols = {
        name: F.lit("mine") for name in ("vector", "cell", "value", "point")
    }
    return materialize(
        spark.createDataFrame(make_embedding_table(vectors))
        .coalesce(2)
        .withColumns(conflicting_cols)
    )


def make_points_with_variances(variances: np.ndarray, count: int = 300) -> np.ndarray:
    """Generate points whose covariance has exactly the given eigenvalues, along random principal axes."""
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((count, len(variances)))
    whitened = np.linalg.qr(noise - noise.mean(axis=0))[0] * math.sqrt(count)
    return (
        whitened
        * np.sqrt(variances)
        @ np.linalg.qr(rng.standard_normal((len(variances),) * 2))[0]
    )


def dense_whitening(
    train_points: np.ndarray, points: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened `points` and the explained variance ratios, using a dense SVD of `train_points`."""
    train_points, points = train_points - train_points[0], points - train_points[0]
    _, singular_values, axes = np.linalg.svd(
        train_points - train_points.mean(axis=0), full_matrices=False
    )
    projection = (
        axes[:n_components].T
        / singular_values[:n_components]
        * math.sqrt(len(train_points))
    )
    return (points - train_points.mean(axis=0)) @ projection, (
        singular_values**2 / (singular_values**2).sum()
    )[:n_components]


def assert_close_up_to_sign(
    actual: np.ndarray, expected: np.ndarray, tolerance: float
) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)),
        expected,
        atol=tolerance,
        rtol=0,
    )


def collect_whitened_rows(df, model) -> list:
    return [
        row
        for _, row in collect_rows(
            df.select("vec_id", whitening.whitened("embedding", model))
        )
    ]


@pytest.mark.parametrize(
    "variances",
    [
        1 / np.arange(1, 81),
        np.linspace(1.1, 1, 80),
        np.append([1e8, 1e4], 0.8 ** np.arange(78)),
    ],
    ids=["falling", "flat", "dominated"],
)
def test_components_match_dense_reference(spark, variances):
    points = make_points_with_variances(variances) + 1e6
    df = make_embeddings_df(spark, points.tolist())
    model = whitening.fit(df, components=6)
    expected, variance_ratios = dense_whitening(points, points, 6)
    assert_close_up_to_sign(np.array(collect_whitened_rows(df, model)), expected, 1e-6)
    np.testing.assert_allclose(
        model.variances / model.total_variance, variance_ratios, rtol=1e-7
    )
    assert model.residual <= 1e-13 and 5 < model.passes < 80
    assert whitening.identity_error(df, model) < 1e-7


def test_resolves_eigenvalue_cluster_larger_than_block_size(spark):
    variances = np.append(np.linspace(1 + 1e-6, 1, 14), np.linspace(0.2, 0.1, 26))
    df = make_embeddings_df(spark, make_points_with_variances(variances).tolist())
    model = whitening.fit(df, components=2)
    np.testing.assert_allclose(model.variances, variances[:2], rtol=1e-12)
    assert model.residual <= 1e-13


def test_equal_eigenvalues_yield_orthonormal_basis(spark):
    df = make_embeddings_df(spark, make_points_with_variances(np.ones(30)).tolist())
    model = whitening.fit(df, components=4)
    assert len(model.variances) == 4 and whitening.identity_error(df, model) < 1e-12


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_vectors = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [4.0], [], [0.0, -1.0, 5.0]]
    df = make_embeddings_df(
        spark,
        [*valid_vectors, None, [1.0, None, 2.0], [math.nan] * 9, [math.inf, 0.0, 0.0]],
    )
    actual = collect_whitened_rows(df, whitening.fit(df))
    padded = np.array([vector + [0] * (3 - len(vector)) for vector in valid_vectors])
    assert_close_up_to_sign(
        np.array(actual[:5]), dense_whitening(padded, padded, 3)[0], 1e-12
    )
    assert actual[5:] == [None] * 4


def test_drops_zero_variance_components(spark):
    low_rank_points = np.random.default_rng(2).standard_normal((4, 50))
    assert (
        len(
            whitening.fit(make_embeddings_df(spark, low_rank_points.tolist())).variances
        )
        == 3
    )
    constant_df = make_embeddings_df(spark, [[0.1, 0.7]] * 3)
    assert collect_whitened_rows(constant_df, whitening.fit(constant_df)) == [[]] * 3


def assert_query_matches_dense_version(
    spark, data_dir: str, input_rows: list[dict]
) -> None:
    actual = queries.whitened_embeddings(spark, data_dir).toPandas()
    actual = actual.sort_values(["vec_id", "deviation", "component"], kind="stable")
    points = (
        np.floor(64 * np.array([row["embedding"] for row in input_rows])).astype(
            np.int64
        )
        + 1_000_000
    )
    distinct = np.unique(points, axis=0)
    n_components = min(16, points.shape[1])
    expected, variance_ratios = dense_whitening(distinct, points, n_components)
    deviations = ((len(distinct) * points - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert actual.component.tolist() == list(range(1, n_components + 1)) * len(points)
    assert (actual.n == len(distinct)).all() and actual.deviation.tolist() == np.repeat(
        deviations, n_components
    ).tolist()
    assert_close_up_to_sign(
        actual.whitened.to_numpy().reshape(-1, n_components), expected, 1e-9
    )
    np.testing.assert_allclose(
        actual.explained, np.tile(variance_ratios, len(points)), rtol=1e-11
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12


def test_query_matches_dense_reference(spark, data_dir):
    input_rows = (
        pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    )
    assert_query_matches_dense_version(spark, data_dir, input_rows)


def test_query_deduplicates_points_before_fitting(spark, tmp_path):
    vectors = np.random.default_rng(3).standard_normal((20, 4)).tolist()
    vectors += [vectors[0]] * 30
    table = make_embedding_table(
        [*vectors, None, [None] * 4, [math.nan] * 4, [1e30] * 4],
        [*range(49), None, 1, 2, 3, 4],
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_query_matches_dense_version(spark, str(tmp_path), table.to_pylist()[:50])


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(make_embedding_table([]), tmp_path / "embeddings.parquet")
    assert collect_rows(queries.whitened_embeddings(spark, str(tmp_path))) == []
