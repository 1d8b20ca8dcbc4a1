"""Test spectrum slicing against LAPACK and whitening against NumPy."""

import numpy as np
import pytest

from loangauge.llm import queries
from loangauge.llm.spectrum import Spectrum
from loangauge.llm.whitening import Whitening, fit_whitening, moments
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    table,
)
from tests.support import values

SPECTRA = {
    "spread": np.linspace(30, 120, 64),
    "fifteen orders": np.logspace(-9, 6, 40),
    "repeated": np.repeat([7.0, 3, 3.5, 1], 8),
    "nearly repeated": 1 + np.logspace(-16, -8, 30),
    "half without variance": np.append(np.arange(1.0, 11), np.zeros(10)),
    "indefinite": np.arange(-6.0, 7),
    "tiny": np.arange(1, 9) * 1e-200,
    "one dimension": np.array([2.0]),
}


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = Spectrum(matrix).leading(len(matrix))
    tolerance = 1e-11 * np.abs(matrix).max()
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() <= 1e-13


def make_embeddings_df(spark, vectors):
    return table(spark, "embeddings", list(enumerate(vectors)))


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(3))
def test_spectrum_slicing_returns_eigenpairs_in_descending_order(name, seed):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(SPECTRA[name]),) * 2)
    )[0]
    matrix = rotation * SPECTRA[name] @ rotation.T
    assert_valid_eigendecomposition((matrix + matrix.T) / 2)
    assert_valid_eigendecomposition(np.diag(SPECTRA[name]))


def test_decomposes_small_integer_matrices_with_zero_pivots():
    rng = np.random.default_rng(0)
    for size in [*range(1, 7)] * 40:
        matrix = rng.integers(-1, 2, (size, size)).astype(float)
        assert_valid_eigendecomposition(matrix + matrix.T)


def test_counts_eigenvalues_above_shift():
    matrix = np.random.default_rng(1).normal(size=(30, 30))
    spectrum = Spectrum(matrix + matrix.T)
    eigenvalues = np.linalg.eigvalsh(matrix + matrix.T)
    assert all(
        spectrum.count_above(shift) == (eigenvalues > shift).sum()
        for shift in np.linspace(-20, 20, 101)
    )


def test_raises_on_convergence_to_wrong_eigenvalue(monkeypatch):
    monkeypatch.setattr(
        Spectrum, "_converge", lambda self, index, converged: (0.5, np.array([0.0, 1]))
    )
    with pytest.raises(ArithmeticError, match="not eigenvalue 1"):
        Spectrum(np.diag([2.0, 1])).leading(1)


def test_whitened_embeddings_query_matches_dense_eigendecomposition(
    spark, medium_folder
):
    embeddings = np.array(
        values(
            queries.read_table(spark, medium_folder, "embeddings").orderBy("vec_id"),
            "embedding",
        )
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(embeddings.T, bias=True))
    expected = (
        (embeddings - embeddings.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, :-33:-1]
    actual = np.array(
        values(
            queries.whitened_embeddings(spark, medium_folder).orderBy("vec_id"),
            "whitened",
        )
    )
    assert (
        np.abs(actual - expected * np.sign((actual * expected).sum(axis=0))).max()
        < 1e-9
    )


def test_preserves_precision_for_vectors_with_large_offset(spark):
    base_vectors = np.random.default_rng(2).integers(-9, 9, (300, 5))
    df = make_embeddings_df(spark, (base_vectors + 10**9).tolist()).selectExpr(
        "cast(embedding AS array<long>) AS embedding"
    )
    model = fit_whitening(df)
    assert list(model.moments.sums) == (base_vectors + 10**9).sum(axis=0).tolist()
    assert (
        np.abs(model.moments.covariance - np.cov(base_vectors.T, bias=True)).max()
        < 1e-10
    )
    assert model.identity_error(df) < 1e-10 and model.explained.sum() == pytest.approx(
        1
    )
    assert model.identity_error(
        df.selectExpr("transform(embedding, x -> 2 * x) AS embedding")
    ) == pytest.approx(3)


def test_handles_edge_case_rows(spark):
    valid_vectors = [[2, 0, 5], [-2, 0, 5], [0, 1, 5], [0, -1, 5]] * 2
    invalid_vectors = [
        None,
        [],
        [1, None, 1],
        [1, np.nan, 1],
        [np.inf, 1, 1],
        [1, 1, -np.inf],
        [9, 9],
        [9] * 100_000,
    ]
    df = with_conflicting_columns(
        table(
            spark,
            "embeddings",
            [(None, vector) for vector in [*valid_vectors, *invalid_vectors]],
        )
    )
    model = fit_whitening(df)
    rows = model.apply(df).collect()
    assert model.moments.count == 8 and model.explained == pytest.approx([0.8, 0.2])
    assert np.allclose(
        [row.whitened for row in rows[:8]], np.sqrt(2) * np.sign(valid_vectors)[:, :2]
    )
    assert [row.whitened for row in rows[8:]] == [None] * len(invalid_vectors)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    ("vectors", "whitened"), [([], []), ([None], [None]), ([[0.1, 0.7]] * 7, [[]] * 7)]
)
def test_zero_variance_input_has_no_components(spark, vectors, whitened):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert (
        values(model.apply(df), "whitened") == whitened
        and model.identity_error(df) == 0
    )


@pytest.mark.parametrize("kinds", [("long", "long"), ("long", "double")])
def test_merged_batch_moments_match_full_dataset(spark, kinds):
    rng = np.random.default_rng(5)
    batches = [rng.integers(0, 9, (40, 6)) + 1e6, rng.integers(20, 90, (7, 6)) + 1e6]
    first, second = (
        moments(
            make_embeddings_df(spark, batch.tolist()).selectExpr(
                f"CAST(embedding AS array<{dtype}>) AS embedding"
            )
        )
        for batch, dtype in zip(batches, kinds)
    )
    empty = moments(make_embeddings_df(spark, []))
    vectors = np.vstack(batches)
    merged = empty + first + empty + second
    covariance = np.cov(vectors.T, bias=True)
    assert (merged.count, list(merged.sums), merged.is_exact) == (
        47,
        vectors.sum(axis=0).tolist(),
        "double" not in kinds,
    )
    assert merged.covariance == pytest.approx(covariance, rel=1e-9)
    assert Whitening.of(merged, 3).eigenvalues == pytest.approx(
        np.linalg.eigvalsh(covariance)[:2:-1], rel=1e-9
    )
    with pytest.raises(ValueError, match="6 and of 2 entries"):
        merged + moments(make_embeddings_df(spark, [[1.0, 2.0]]))


@pytest.mark.parametrize(
    ("count", "kind"), [(0, "double"), (1, "double"), (30, "double"), (30, "long")]
)
def test_reloaded_model_produces_identical_output(spark, tmp_path, count, kind):
    embeddings_df = make_embeddings_df(
        spark, np.random.default_rng(6).normal(0, 50, (count, 5)).tolist()
    )
    df = embeddings_df.selectExpr(f"CAST(embedding AS array<{kind}>) AS embedding")
    path = str(tmp_path / "model.json")
    model = fit_whitening(df, 3)
    model.save(spark, path)
    loaded = Whitening.load(spark, path)
    assert values(loaded.apply(df)) == values(model.apply(df))
    assert repr(loaded.moments.sums) == repr(model.moments.sums)
    assert np.array_equal(loaded.moments.covariance, model.moments.covariance)
