"""Tests that compare whitening with a NumPy covariance and eigendecomposition reference, using synthetic vectors."""

import numpy as np
import pytest

from coldtrail.llm.eigenpairs import leading_eigenpairs, tridiagonalize
from coldtrail.llm.whitening import Whitening
from tests.llm.corpus import results

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
RNG = np.random.default_rng(5)


def make_matrix_with_eigenvalues(eigenvalues) -> np.ndarray:
    basis, _ = np.linalg.qr(RNG.standard_normal((len(eigenvalues), len(eigenvalues))))
    return basis * eigenvalues @ basis.T


def reference_whitening(
    matrix: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened rows and the explained variance ratio of each component."""
    centred = matrix - matrix.mean(0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    top_eigenvalues = eigenvalues[::-1][:num_components]
    eigenvectors = eigenvectors[:, ::-1][:, :num_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(0), np.arange(len(top_eigenvalues))]
    )
    return (
        centred @ eigenvectors / np.sqrt(top_eigenvalues),
        top_eigenvalues / eigenvalues.sum(),
    )


MATRICES = {
    "plain": make_matrix_with_eigenvalues(RNG.normal(size=70)),
    "repeated": make_matrix_with_eigenvalues([3.0] * 20 + [1.0] * 20 + [0.0] * 5),
    "clustered": make_matrix_with_eigenvalues(1 + 1e-15 * np.arange(30) ** 3),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)) * 1e200,
    "near pairs": np.diag(np.abs(np.arange(-15.0, 16)))
    + np.eye(31, k=1)
    + np.eye(31, k=-1),
    "blocks": np.kron(np.eye(6), make_matrix_with_eigenvalues([1, 2, 3])),
    "diagonal": np.diag([0.0, 2, 1, 2, 0]),
    "identity": np.eye(9),
    "zero": np.zeros((3, 3)),
    "two": np.array([[0.0, 1], [1, 0]]),
    "one": np.array([[4e-200]]),
}


@pytest.mark.parametrize("count", [3, 100])
@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_within_rounding_error(name, count):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-13 * np.linalg.norm(matrix, 2)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:count], 0, tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, 0, tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), 0, 1e-12
    )


def test_sturm_counts_match_numpy_eigenvalue_counts():
    shifts = np.linspace(-4, 4, 99)
    tridiagonal = tridiagonalize(MATRICES["plain"])[0]
    assert list(tridiagonal.count_below(shifts)) == list(
        np.searchsorted(np.linalg.eigvalsh(MATRICES["plain"]), shifts)
    )


def test_whitens_vectors_with_large_mean_and_skips_invalid_vectors(documents):
    matrix = 1e8 + RNG.standard_normal((900, 12)) @ make_matrix_with_eigenvalues(
        np.arange(1.0, 13)
    )
    matrix[1] = matrix[0]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 13,
        *([bad_value] + [0.0] * 11 for bad_value in (None, np.nan, -np.inf, 1e200)),
    ]
    vectors_df = documents(
        [*enumerate(matrix.tolist()), *((None, vector) for vector in invalid_vectors)],
        VECTORS_SCHEMA,
    )
    model, (expected, explained) = Whitening.fit(vectors_df, 5), reference_whitening(
        matrix, 5
    )
    rows = results(vectors_df, model.transform(vectors_df), "whitened")
    assert model.moments.count == 900 and all(
        (row.vec_id is None) == (row.whitened is None) for row in rows
    )
    whitened = {row.vec_id: row.whitened for row in rows}
    np.testing.assert_allclose(
        [whitened[vec_id] for vec_id in range(900)], expected, 0, 1e-7
    )
    np.testing.assert_allclose(model.explained, explained)
    assert model.identity_error(model.transform(vectors_df)) < 1e-12
    assert model.identity_error(model.transform(vectors_df.where("vec_id < 50"))) > 0.05


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 0.7, 0.3]] * 7, 0),
        ([[0.1 * n, 0.7 * n, 5.0] for n in range(7)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components(documents, vectors, components):
    vectors_df = documents(enumerate(vectors), VECTORS_SCHEMA)
    model = Whitening.fit(vectors_df, 8)
    whitened_df = model.transform(vectors_df, output_col="vector")
    assert [len(row.vector) for row in whitened_df.collect() if row.embedding] == [
        components
    ] * sum(map(bool, vectors))
    assert (
        len(model.explained) == components
        and model.identity_error(whitened_df, "vector") < 1e-12
    )
