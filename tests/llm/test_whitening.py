"""Tests for whitening against a dense eigendecomposition. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.polynomial.chebyshev import Chebyshev
from pyspark.sql import functions as F

from stepflow.llm.chebyshev import (
    RitzPairs,
    apply_chebyshev_filter,
    compute_top_eigenpairs,
)
from stepflow.llm.queries import whitened_embeddings
from stepflow.llm.whitening import Whitening
from stepflow.sources.tables import literal_table
from tests.llm.corpus import read_stored_rows
from tests.support import conf_for_task_count, keyed, rows_of, settings

SPECTRA = {
    "flat": np.linspace(1.1, 1, 200),
    "steep": 10.0 ** -np.minimum(np.arange(200) * 2.5, 12),
    "decaying": 1 / np.arange(1, 201),
    "tied": np.repeat([3.0, 1.0], [6, 194]),
    "tied beyond the block": np.repeat([3.0, 1.0], [60, 140]),
    "nearly tied beyond the block": np.repeat([3.0, 1.0], [60, 140])
    - 1e-10 * np.arange(200),
    "low rank": np.repeat([5.0, 2.0, 0.0], [1, 1, 198]),
    "a few dead directions": np.append(np.linspace(1.1, 1, 197), np.zeros(3)),
    "many dead directions": np.append(np.linspace(1.1, 1, 160), np.zeros(40)),
    "one outlier": np.append(1e4, np.linspace(1.5, 1, 199)),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return (basis * eigenvalues) @ basis.T


def make_embeddings_df(spark, vectors: list):
    return literal_table(
        spark, enumerate(vectors), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )


def assert_query_matches_reference(spark, data_dir: str) -> None:
    quantized = {
        vec_id: [int(np.floor(256 * entry)) for entry in vector]
        for vec_id, vector in read_stored_rows(
            data_dir, "embeddings", "vec_id", "embedding"
        )
        if vector is not None and None not in vector and np.isfinite(vector).all()
    }
    unique_vectors = np.unique(list(quantized.values()), axis=0)
    n = len(unique_vectors)
    sums = unique_vectors.sum(axis=0).tolist()
    covariance = np.cov(unique_vectors.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., :-5:-1] for part in np.linalg.eigh(covariance)
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(4)]
    )

    actual = keyed(whitened_embeddings(spark, data_dir), "vec_id", "component")
    assert len(actual) == 4 * len(quantized)
    for vec_id, x in quantized.items():
        whitened = (
            (x - unique_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
        )
        deviation = sum((n * entry - total) ** 2 for entry, total in zip(x, sums))
        for component in range(4):
            row = actual[vec_id, component + 1]
            assert (row["n"], row["deviation"]) == (n, deviation)
            assert abs(row["whitened"] - whitened[component]) < 1e-8
            assert (
                abs(row["explained"] - eigenvalues[component] / np.trace(covariance))
                < 1e-12
            )
            assert row["identity_error"] < 1e-10


def test_filter_recurrence_matches_chebyshev_polynomial():
    eigenvalues = np.linspace(4, 0, 9)
    pairs = RitzPairs(eigenvalues, np.eye(9), np.diag(eigenvalues))
    actual = apply_chebyshev_filter(
        lambda block: eigenvalues[:, None] * block, pairs, 0.5, 3, 7
    )
    assert np.diag(actual) == pytest.approx(Chebyshev.basis(7, [0.5, 3])(eigenvalues))


@pytest.mark.parametrize("name", SPECTRA)
def test_eigensolver_converges_on_difficult_spectra(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    initial_block = np.random.default_rng(0).normal(size=(200, 32))
    pairs, _ = compute_top_eigenpairs(
        lambda block: matrix @ block, initial_block, 4, 1e-12, 200, max_columns=100
    )
    eigenvalues = pairs.values[:4]
    eigenvectors = pairs.vectors[:, :4]
    max_eigenvalue = SPECTRA[name][0]
    assert eigenvalues == pytest.approx(SPECTRA[name][:4], abs=1e-12 * max_eigenvalue)
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 2e-12 * max_eigenvalue
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(4))


def test_chebyshev_filter_needs_far_fewer_passes_than_power_iteration():
    eigenvalues = SPECTRA["flat"]
    initial_block = np.random.default_rng(0).normal(size=(200, 32))
    _, n_products = compute_top_eigenpairs(
        make_matrix_with_spectrum(eigenvalues).dot,
        initial_block,
        4,
        1e-12,
        200,
        max_columns=32,
    )
    assert n_products < np.log(1e-12) / np.log(eigenvalues[32] / eigenvalues[3]) / 30


def test_eigensolver_raises_when_not_converged():
    matrix = make_matrix_with_spectrum(SPECTRA["flat"])
    initial_block = np.random.default_rng(0).normal(size=(200, 8))
    with pytest.raises(ArithmeticError, match="after 5 passes"):
        compute_top_eigenpairs(
            lambda block: matrix @ block, initial_block, 4, 1e-12, 5, max_columns=8
        )


def test_preserves_precision_with_large_offset_and_many_tasks(spark):
    noise = np.random.default_rng(2).normal(size=(300, 12)) * 0.25 ** np.arange(12)
    points = noise + 1e7
    df = make_embeddings_df(spark, points.tolist()).repartition(18)
    many_tasks_conf = conf_for_task_count(300, 18) | {
        "spark.sql.files.maxPartitionBytes": 1 << 20
    }
    with settings(spark, many_tasks_conf):
        whitening = Whitening.fit(df, n_components=3, n_spare=3)
    expected_variances = np.linalg.eigvalsh(np.cov((points - 1e7).T, bias=True))[::-1]
    assert whitening.variances == pytest.approx(expected_variances[:3], rel=1e-10)
    assert (
        whitening.residuals <= 1e-12 * expected_variances[0]
    ).all() and whitening.n_products > 1
    whitened = np.array([row["whitened"] for row in rows_of(whitening.apply(df))])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)


def test_invalid_vectors_whiten_to_null_and_zero_variance_components_to_zero(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 0.0], [float("-inf")]]
    df = make_embeddings_df(
        spark, [[], [0.0, 0.0], [4.0], [4.0, 0.0, 0.0], *invalid_vectors]
    ).coalesce(2)
    df = df.withColumns(
        {name: F.lit("junk") for name in ("whitened", "cells", "width")}
    )
    whitening = Whitening.fit(df, n_components=4)
    assert (whitening.n_rows, whitening.explained.tolist()) == (
        4,
        pytest.approx([1, 0, 0]),
    )
    actual = [
        row["whitened"]
        for _, row in sorted(keyed(whitening.apply(df), "vec_id").items())
    ]
    assert np.array(actual[:4]) == pytest.approx(
        np.array([[-1, 0, 0]] * 2 + [[1, 0, 0]] * 2)
    )
    assert actual[4:] == [None] * 4 and whitening.identity_error < 1e-12


def test_handles_identical_vectors_and_empty_input(spark):
    identical_df = make_embeddings_df(spark, [[0.1, 0.7]] * 3).coalesce(1)
    assert [
        row["whitened"]
        for row in rows_of(Whitening.fit(identical_df, 1).apply(identical_df))
    ] == [[0.0]] * 3
    assert (
        rows_of(Whitening.fit(identical_df.limit(0), 2).apply(identical_df))[0][
            "whitened"
        ]
        == []
    )


@pytest.mark.parametrize("n_fitted", [30, 0])
def test_reloaded_model_streaming_output_matches_batch(spark, tmp_path, n_fitted):
    points = np.random.default_rng(4).normal(size=(40, 5)).tolist()
    fitted = Whitening.fit(
        make_embeddings_df(spark, points[:n_fitted]).coalesce(2), n_components=2
    )
    fitted.save(spark, f"{tmp_path}/model")
    loaded = Whitening.load(spark, f"{tmp_path}/model")
    np.testing.assert_equal(vars(loaded), vars(fitted))

    holdout_df = make_embeddings_df(spark, [*points[30:], None]).coalesce(1)
    holdout_df.write.parquet(f"{tmp_path}/arriving")
    whitened_df = loaded.apply(
        spark.readStream.schema(holdout_df.schema).parquet(f"{tmp_path}/arriving")
    )
    writer = whitened_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/position"
    ).awaitTermination()
    actual_df = spark.read.parquet(f"{tmp_path}/out")
    assert keyed(actual_df, "vec_id") == keyed(fitted.apply(holdout_df), "vec_id")


def test_whitened_embeddings_fits_on_distinct_vectors_and_skips_invalid_ones(
    spark, tmp_path
):
    vectors = (np.random.default_rng(3).normal(size=(40, 6)) + 5000).tolist()
    vectors += [vectors[0]] * 30 + [
        None,
        [None] * 6,
        [float("inf")] * 6,
        [float("nan")] * 6,
    ]
    columns = {
        "vec_id": range(74),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert_query_matches_reference(spark, str(tmp_path))


@pytest.mark.parametrize("vectors", [[], [[3e38, 0.0], [-3e38, 1.0]]])
def test_whitened_embeddings_handles_empty_input_and_deviation_overflow(
    spark, tmp_path, vectors
):
    ids = np.arange(len(vectors))
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": embeddings}),
        tmp_path / "embeddings.parquet",
    )
    actual = rows_of(whitened_embeddings(spark, str(tmp_path)))
    assert [row["deviation"] for row in actual] == [None] * 2 * len(vectors)


def test_whitened_embeddings_match_dense_reference(spark, medium_tables):
    assert_query_matches_reference(spark, medium_tables)
