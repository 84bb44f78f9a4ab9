"""Test whitening against NumPy's double-precision solver and exact integer arithmetic. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from deskmeter.llm import eigen_refinement, reports
from deskmeter.llm.eigen_refinement import (
    apply_refinement_step,
    compute_refined_eigenpairs,
    single_precision_eigenvectors,
)
from deskmeter.llm.whitening import fit_whitening
from tests.comparison import create_df
from tests.llm.made_up import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SPECTRA = {
    "apart": np.linspace(1, 2, 64),
    "graded": np.logspace(0, -12, 40),
    "clustered": np.concatenate(
        [
            1 + 1e-9 * np.arange(10),
            0.5 + 1e-11 * np.arange(5),
            np.linspace(0.1, 0.4, 20),
        ]
    ),
    "nested_clusters": 1
    + np.concatenate([[0.5], 1e-6 + 1e-13 * np.arange(4), 1e-12 * np.arange(4)]),
    "repeated": np.repeat([3.0, 1.0, 0.0], 8),
    "all_equal": np.ones(16),
    "zero": np.zeros(5),
    "single": np.array([7.0]),
    "beyond_single_precision": np.linspace(1, 2, 12) * 1e60,
    "wide": np.linspace(1, 2, 600),
}


def _matrix_with_spectrum(eigenvalues):
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2


def _generate_correlated_vectors(count, width, seed=2):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, width)) @ rng.normal(size=(width, width))).astype(
        np.float32
    )


def _edge_case_rows():
    vectors = _generate_correlated_vectors(300, 20).tolist()
    invalid_vectors = [
        [*vectors[0][:-1], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows = list(
        enumerate(
            [
                *vectors,
                *[vectors[5]] * 150,
                [0.0] * 20,
                *invalid_vectors,
                None,
                [],
                [1.0, 2.0],
            ]
        )
    )
    return [*rows, rows[3], (None, vectors[4])]


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    matrix = _matrix_with_spectrum(SPECTRA[name])
    spectral_norm = SPECTRA[name].max()
    eigenvalues, eigenvectors = compute_refined_eigenpairs(matrix)
    assert (
        np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max()
        <= 1e-13 * spectral_norm
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-13 * spectral_norm
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-13
    )


def test_refinement_step_converges_quadratically_from_single_precision():
    matrix = _matrix_with_spectrum(SPECTRA["apart"])
    refined_vectors, _, initial_error = apply_refinement_step(
        matrix, single_precision_eigenvectors(matrix)
    )
    assert (
        initial_error > 1e-8
        and apply_refinement_step(matrix, refined_vectors)[2] < 1e-10
    )


def test_clustered_eigenvalues_require_subproblem_solves(monkeypatch):
    monkeypatch.setattr(eigen_refinement, "_clusters", lambda eigenvalues, gap: [])
    with pytest.raises(ArithmeticError):
        compute_refined_eigenpairs(_matrix_with_spectrum(SPECTRA["clustered"]))


def _assert_report_equals_brute_force(spark, corpus_dir, width):
    rows = pq.read_table(
        f"{corpus_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    ).to_pylist()
    quantized_rows = [
        (
            row["vec_id"],
            tuple(math.floor(64 * value) + 1_000_000 for value in row["embedding"]),
        )
        for row in rows
        if len(row["embedding"] or []) == width
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    distinct_vectors = sorted({vector for _, vector in quantized_rows})
    count = len(distinct_vectors)
    totals = [sum(values) for values in zip(*distinct_vectors)]
    covariance = np.cov(np.array(distinct_vectors) - 1_000_000, rowvar=False, bias=True)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(covariance)
    )

    result_df = reports.whitened_embeddings(spark, str(corpus_dir))
    assert result_df.dtypes[1:] == [
        ("component", "int"),
        *((name, "bigint") for name in ("n", "deviation")),
        *((name, "double") for name in ("whitened", "explained", "identity_error")),
    ]
    actual_rows = result_df.toArrow().to_pylist()
    vectors_by_id = dict(quantized_rows)
    assert sorted(
        (str(row["vec_id"]), row["component"]) for row in actual_rows
    ) == sorted(
        (str(vec_id), component)
        for vec_id, _ in quantized_rows
        for component in range(1, 17)
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(width)]
    )
    for row in actual_rows:
        index = row["component"] - 1
        deviations = [
            count * value - total
            for value, total in zip(vectors_by_id[row["vec_id"]], totals)
        ]
        assert (row["n"], row["deviation"]) == (
            count,
            sum(deviation**2 for deviation in deviations),
        )
        assert row["whitened"] == pytest.approx(
            deviations @ eigenvectors[:, index] / count / math.sqrt(eigenvalues[index]),
            abs=1e-8,
        )
        assert row["explained"] == pytest.approx(
            eigenvalues[index] / covariance.trace(), rel=1e-10
        )
        assert row["identity_error"] < 1e-10


@pytest.mark.overlap
def test_report_matches_brute_force_on_sample_corpus(spark, sample_data):
    _assert_report_equals_brute_force(spark, sample_data / "sf0.01", 64)


@pytest.mark.overlap
def test_report_matches_brute_force_on_edge_case_rows(spark, tmp_path):
    embeddings_df = with_conflicting_columns(
        create_df(spark, _edge_case_rows(), EMBEDDINGS_SCHEMA).repartition(5)
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    _assert_report_equals_brute_force(spark, tmp_path, 20)


@pytest.mark.overlap
@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, [0.3, 0.1])] * 3],
    ids=["empty", "null", "one_vector"],
)
def test_degenerate_input_yields_no_components(spark, tmp_path, rows):
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert not reports.whitened_embeddings(spark, str(tmp_path)).collect()
    assert not len(fit_whitening(embeddings_df).variances)


@pytest.mark.overlap
def test_transform_preserves_rows_and_columns_and_counts_duplicates(spark):
    embeddings_df = with_conflicting_columns(
        create_df(spark, _edge_case_rows(), EMBEDDINGS_SCHEMA).repartition(4)
    )
    model = fit_whitening(embeddings_df)
    whitened_df = model.transform(embeddings_df)
    vectors = whitened_df.toArrow()["embedding"].to_pylist()
    valid_vectors = np.array([vector for vector in vectors if vector is not None])
    assert (
        whitened_df.columns == embeddings_df.columns
        and vectors.count(None) == 7
        and model.count == len(valid_vectors)
    )
    assert np.abs(valid_vectors.mean(axis=0)).max() < 1e-9
    assert (
        np.abs(np.cov(valid_vectors, rowvar=False, bias=True) - np.eye(20)).max() < 1e-9
    )
    unrelated_df = create_df(
        spark,
        list(enumerate(_generate_correlated_vectors(300, 20, seed=3).tolist())),
        EMBEDDINGS_SCHEMA,
    )
    assert (
        model.identity_error(embeddings_df)
        < 1e-9
        < 1
        < model.identity_error(unrelated_df)
    )


@pytest.mark.overlap
def test_zero_variance_components_are_dropped(spark):
    coplanar_rows = [
        (n, [float(n % 5), float(n % 7), float(n % 5 + n % 7), 1e6]) for n in range(70)
    ]
    embeddings_df = create_df(spark, coplanar_rows, EMBEDDINGS_SCHEMA)
    model = fit_whitening(embeddings_df)
    assert len(model.variances) == 2 and model.explained.sum() == pytest.approx(1)
    assert model.identity_error(embeddings_df) < 1e-12


@pytest.mark.overlap
def test_large_values_do_not_overflow(spark, tmp_path):
    rows = [(1, [1e30, 0.0]), (2, [1e12, 0.0]), (3, [0.0, 1e12]), (4, [0.0, 0.0])]
    create_df(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual_rows = reports.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(row.vec_id, row.deviation) for row in actual_rows} == {
        (2, None),
        (3, None),
        (4, None),
    }
