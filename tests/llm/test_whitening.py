"""Tests that block-matrix whitening matches a local eigendecomposition."""

import numpy as np
import pytest

from reelrank.llm.model_store import load_or_fit_model
from reelrank.llm.whitening import (
    RowBlocks,
    Whitening,
    fit_whitening,
    compute_whitening_error,
    extract_tiles,
    vector_digest,
    whiten,
)
from tests.llm.helpers import table

SCHEMA = "vec_id long, embedding array<double>, row string, vector int, whitened string"


def make_correlated_vectors(n_rows: int, dimension: int) -> np.ndarray:
    """Generate vectors whose large mean would make an uncentered scatter matrix lose precision."""
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(n_rows, dimension)) @ rng.normal(size=(dimension, dimension))
        + 1e7
    )


@pytest.mark.parametrize("block_values", [24, 1 << 19])
def test_projection_matches_local_fit(spark, tmp_path, block_values):
    vectors = make_correlated_vectors(401, 6)
    valid = vectors.tolist() + [vectors[0].tolist()] * 200
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 5 + [None],
        [np.nan] * 6,
        [1.0] * 5 + [np.inf],
    ]
    input_rows = [
        (n % 500 or None, vec, f"{n:03}", 7, "old")
        for n, vec in enumerate(valid + invalid)
    ]
    df = table(spark, SCHEMA, input_rows)
    path = f"{tmp_path}/model"
    model = load_or_fit_model(
        spark, Whitening, path, lambda: fit_whitening(df, 4, block_values)
    )

    variances, axes = (
        np.flip(part, -1) for part in np.linalg.eigh(np.cov(vectors.T, ddof=0))
    )
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(6)])
    expected = ((valid - vectors.mean(axis=0)) @ axes / np.sqrt(variances))[:, :4]
    assert model.moments.n == 401
    assert model.explained == pytest.approx(variances[:4] / variances.sum())

    result = whiten(df, model, block_values)
    actual = result.orderBy("row").collect()
    assert result.columns == df.columns
    assert [(row.vec_id, row.vector) for row in actual] == [
        (row[0], 7) for row in input_rows
    ]
    assert np.abs([row.whitened for row in actual[:601]] - expected).max() < 1e-6
    assert [row.whitened for row in actual[601:]] == [None] * len(invalid)
    assert compute_whitening_error(result, block_values) < 1e-8


def test_error_detects_drift_and_zero_variance_components_are_dropped(spark):
    plane = make_correlated_vectors(50, 2) - 1e7
    vectors = np.column_stack([plane, plane.sum(axis=1), np.ones(50)])
    model = fit_whitening(table(spark, SCHEMA, enumerate(vectors.tolist())))
    assert len(model.variances) == 2 and model.explained.sum() == pytest.approx(1)
    doubled = whiten(table(spark, SCHEMA, enumerate((2 * vectors).tolist())), model)
    assert compute_whitening_error(doubled) == pytest.approx(3)


@pytest.mark.parametrize("kind", ["float", "tinyint"])
def test_narrow_types_keep_precision_and_input_vectors_can_be_dropped(spark, kind):
    vectors = np.random.default_rng(2).integers(60, 128, (40, 3)).astype(float)
    df = table(spark, SCHEMA, enumerate([*vectors.tolist(), vectors[0].tolist(), None]))
    downcast_col = df.embedding.cast(f"array<{kind}>")
    df = df.select("vec_id", downcast_col, vector_digest(downcast_col).alias("digest"))
    model = fit_whitening(df)
    assert model.moments.covariance == pytest.approx(
        np.cov(vectors.T, ddof=0), rel=1e-12
    )

    result = whiten(df, model, drop_vectors=True)
    *actual, duplicate, invalid = (
        row.whitened for row in result.orderBy("vec_id").collect()
    )
    assert result.columns == ["vec_id", "digest", "whitened"] and invalid is None
    assert (
        np.abs(actual - (vectors - vectors.mean(axis=0)) @ model.matrix).max() < 1e-12
    )
    assert (
        duplicate == pytest.approx(actual[0])
        and compute_whitening_error(result, vector_col="digest") < 1e-12
    )


def test_extreme_outlier_does_not_drop_components(spark):
    vectors = [*(make_correlated_vectors(99, 3) - 1e7).tolist(), [5e6, 0.0, 0.0]]
    model = fit_whitening(table(spark, SCHEMA, enumerate(vectors)))
    assert model.variances[-1] < 1e-11 * model.variances[0]
    assert np.cov((vectors @ model.matrix).T, ddof=0) == pytest.approx(
        np.eye(3), abs=1e-4
    )


def test_whitens_data_with_equal_variances(spark):
    corners = [[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]]
    model = fit_whitening(table(spark, SCHEMA, enumerate(corners)))
    assert np.cov((corners @ model.matrix).T, ddof=0) == pytest.approx(np.eye(2))


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[1.0, 2.0]] * 2, [[], []])]
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = table(spark, SCHEMA, enumerate(vectors))
    result = whiten(df, fit_whitening(df))
    assert [
        row.whitened for row in result.collect()
    ] == expected and compute_whitening_error(result) == 0


def test_block_multiplications_per_task_are_bounded(spark):
    df = spark.range(128).selectExpr("id AS row", "array(1D) AS vector")
    tiles = extract_tiles(
        RowBlocks(df, 128, np.zeros(1), block_values=1).partial_scatters()
    )
    partial_sums = tiles.selectExpr("spark_partition_id()", "values[0]").collect()
    assert sorted(partial_sums) == [(partition_id, 8) for partition_id in range(16)]
