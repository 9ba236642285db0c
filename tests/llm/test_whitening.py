"""Tests for whitening, compared with a NumPy reference computed on the full matrix."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df
from tests.compare import collect_tuples
from tramyard.llm import jobs
from tramyard.llm.whitening import (
    apply_whitening,
    load_whitening,
    save_whitening,
    whiten,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [None] * 10,
    [math.nan] * 10,
    [0.0] * 9 + [-math.inf],
    [1.0] * 100_000,
]


def generate_vectors(n_vectors: int, n_dims: int = 10) -> list[list[float]]:
    rng = np.random.default_rng(1)
    correlated = rng.normal(size=(n_vectors, n_dims)) @ rng.normal(
        size=(n_dims, n_dims)
    )
    return correlated.astype(np.float32).tolist()


def reference_whitening(
    fit_vectors: list, vectors: list, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    variances, components = np.linalg.eigh(np.cov(fit_vectors, rowvar=False, bias=True))
    top_indices = np.argsort(-variances)[:n_components]
    whitened = (
        (vectors - np.mean(fit_vectors, axis=0))
        @ components[:, top_indices]
        / np.sqrt(variances[top_indices])
    )
    return whitened, variances[top_indices] / variances.sum()


def assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


def assert_report(spark, folder: str, rows: list[tuple]) -> None:
    quantized = [
        [math.floor(1024 * entry) + 100_000 for entry in vector] for _, vector in rows
    ]
    n = len(quantized)
    sums = [sum(column) for column in zip(*quantized)]
    deviations = [
        sum((n * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in quantized
    ]
    whitened, expected_variance_ratios = reference_whitening(quantized, quantized, 8)

    report = collect_tuples(jobs.whitened_components(spark, folder))

    assert [row[:4] for row in report] == [
        (row[0], component, n, deviation)
        for row, deviation in zip(rows, deviations)
        for component in range(1, 9)
    ]
    values, variance_ratios, errors = np.array([row[4:] for row in report]).T.reshape(
        3, n, 8
    )
    assert_close_up_to_sign(values, whitened)
    np.testing.assert_allclose(
        variance_ratios, np.tile(expected_variance_ratios, (n, 1))
    )
    assert errors.min() == errors.max() < 1e-9


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    assert_report(spark, sample_dir, collect_tuples(df, "vec_id", "embedding"))


def test_job_counts_duplicates_and_drops_invalid_vectors(spark, tmp_path):
    rows = list(enumerate(generate_vectors(40) + generate_vectors(40)[:1] * 20))
    invalid_rows = [(None, vector) for vector in [*INVALID_EMBEDDINGS, [1e30] * 10]]
    make_df(spark, EMBEDDINGS_SCHEMA, rows + invalid_rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_report(spark, str(tmp_path), rows)


@pytest.mark.parametrize("count_copies", [True, False])
def test_preserves_input_rows_and_columns(spark, count_copies):
    distinct = generate_vectors(30)
    vectors = distinct + distinct[:2] * 25
    rows = [*enumerate(vectors), *((None, vector) for vector in INVALID_EMBEDDINGS * 2)]
    conflicting_columns = dict.fromkeys(
        ["key", "vector", "weight", "row", "whitened", "a.b"], lit("mine")
    )
    df = (
        make_df(spark, EMBEDDINGS_SCHEMA, rows)
        .withColumns(conflicting_columns)
        .repartition(3)
    )

    result = whiten(df, count_copies=count_copies)

    assert result.rows.columns == df.columns
    assert (
        collect_tuples(result.rows.filter("vec_id IS NULL"), "whitened", "key")
        == [(None, "mine")] * 12
    )
    actual = [
        row[1]
        for row in collect_tuples(
            result.rows.filter("vec_id >= 0"), "vec_id", "whitened"
        )
    ]
    expected, _ = reference_whitening(
        vectors if count_copies else distinct, vectors, 10
    )
    assert_close_up_to_sign(np.array(actual), expected)
    assert result.identity_error < 1e-9


def test_large_offset_does_not_lose_precision(spark):
    base_vectors = np.rint(np.array(generate_vectors(50, 3)) * 10).astype(np.int64)
    df = make_df(
        spark,
        "x array<bigint>",
        [(vector,) for vector in (base_vectors + 10**12).tolist()],
    )
    moments = whiten(df, "x").model.moments
    assert moments.sums == (base_vectors.sum(axis=0) + 50 * 10**12).tolist()
    np.testing.assert_allclose(
        moments.covariance, np.cov(base_vectors, rowvar=False, bias=True)
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], []),
        ([[1.0, 2.0]] * 3, []),
        (
            [[0.0, 0.0], [1.0, 1.0]],
            [(0, 1, 2 * 1024**2, -1.0), (1, 1, 2 * 1024**2, 1.0)],
        ),
        ([[0.0], [1e12]], [(0, 1, None, -1.0), (1, 1, None, 1.0)]),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, expected):
    df = make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors)))
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    report_df = jobs.whitened_components(spark, str(tmp_path))
    assert (
        collect_tuples(
            report_df, "vec_id", "component", "deviation", "round(whitened, 9)"
        )
        == expected
    )


def test_saved_model_whitens_unseen_vectors(spark, tmp_path):
    fit_vectors = generate_vectors(50)[:40]
    unseen_vectors = generate_vectors(50)[40:] * 2
    model = whiten(
        make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(fit_vectors))), n_components=4
    ).model
    rows = [
        *enumerate(unseen_vectors),
        *((None, vector) for vector in INVALID_EMBEDDINGS),
    ]
    conflicting_columns = dict.fromkeys(
        ["key", "vector", "row", "whitened"], lit("mine")
    )
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(conflicting_columns)

    save_whitening(spark, model, f"{tmp_path}/model")
    loaded_model = load_whitening(spark, f"{tmp_path}/model")
    result_df = apply_whitening(df, loaded_model)

    np.testing.assert_equal(loaded_model, model)
    assert result_df.columns == df.columns
    assert (
        collect_tuples(result_df.filter("vec_id IS NULL"), "whitened", "key")
        == [(None, "mine")] * 6
    )
    actual = [
        row[1]
        for row in collect_tuples(result_df.filter("vec_id >= 0"), "vec_id", "whitened")
    ]
    assert_close_up_to_sign(
        np.array(actual), reference_whitening(fit_vectors, unseen_vectors, 4)[0]
    )
    assert apply_whitening(df.limit(0), loaded_model).count() == 0


@pytest.mark.parametrize(("fit", "expected"), [([], None), ([(1, [1.0, 2.0])] * 2, [])])
def test_model_without_components_can_be_saved_and_applied(
    spark, tmp_path, fit, expected
):
    save_whitening(
        spark, whiten(make_df(spark, EMBEDDINGS_SCHEMA, fit)).model, f"{tmp_path}/model"
    )
    df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [3.0, 4.0])])
    result_df = apply_whitening(df, load_whitening(spark, f"{tmp_path}/model"))
    assert collect_tuples(result_df, "whitened") == [(expected,)]
