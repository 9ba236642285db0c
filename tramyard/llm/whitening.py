"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Vectors are deduplicated first, so even a heavily repeated vector becomes a single weighted row.
Each task computes a partial scatter matrix from its centred vectors, Spark sums the partials, and
the driver eigendecomposes the resulting small covariance matrix. Each distinct vector is then
whitened once and joined back to the input rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, size, when
from pyspark.sql.types import IntegralType

from tramyard.llm.arrays import to_list_array
from tramyard.llm.frames import content_key, materialize, unpack_row, pack_row
from tramyard.operators.basics import aggregate_by

# Variances below this fraction of the largest one are indistinguishable from rounding error.
_MIN_VARIANCE = 1e-10

_MODEL_SCHEMA = (
    "place int, n bigint, total string, covariances array<double>, loadings array<double>, "
    "variances array<double>"
)


class Moments(NamedTuple):
    """The total weight `n`, weighted `sums` and population `covariance` of a set of vectors.

    Sums are exact for integer vectors.
    """

    n: int
    sums: list[Fraction]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return _mean(self.sums, self.n)


class WhiteningModel(NamedTuple):
    """The input `moments`, unit-norm `components` as columns, and their descending `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


class WhiteningResult(NamedTuple):
    """Whitened `rows`, the fitted `model`, and their covariance's max deviation from identity."""

    rows: DataFrame
    model: WhiteningModel
    identity_error: float


def whiten(
    df: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    count_copies: bool = True,
) -> WhiteningResult:
    """Fit a whitening model on the vectors in `column` and add the results as `whitened`.

    Each distinct vector is weighted by its row count, or by one if `count_copies` is false. The
    top `n_components` are kept (all by default), excluding zero-variance components, so the results
    are empty arrays if all vectors are identical. Components with equal variance may use any
    orthogonal basis.

    A vector is excluded from the fit and gets a null result if it is null or empty, contains a null
    or non-finite value, or does not have the most common length (ties go to the shortest). All rows
    and columns are preserved, including duplicate rows, but an existing `whitened` column is
    replaced. Empty input returns no rows.
    """
    keyed = df.select(
        pack_row(), when(_is_valid_vector(column), col(column)).alias("vector")
    )
    keyed = keyed.withColumn("key", content_key("vector"))
    distinct = _deduplicate_vectors(keyed, "count(*)" if count_copies else "1L")
    model = fit_whitening(compute_moments(distinct), n_components)
    whitened = materialize(
        distinct.withColumn("vector", _whiten_column(distinct, model)), "whitened"
    )

    covariance = compute_moments(whitened).covariance
    identity_error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)
    joined = keyed.drop("vector").join(whitened, "key", "left")
    return WhiteningResult(
        unpack_row(joined, whitened=col("vector")), model, float(identity_error)
    )


def apply_whitening(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add `whitened` by applying a fitted `model` to possibly unseen vectors, such as queries.

    The result is null if a vector is null or empty, contains a null or non-finite value, or does
    not match the model's input dimension. All rows and columns are preserved, including duplicate
    rows, but an existing `whitened` column is replaced. Empty input returns no rows.
    """
    is_valid = _is_valid_vector(column) & (size(column) == len(model.components))
    keyed = df.select(pack_row(), when(is_valid, col(column)).alias("vector"))
    keyed = keyed.withColumn("key", content_key("vector"))
    distinct = keyed.filter("vector IS NOT NULL").select("key", "vector").distinct()
    whitened = materialize(
        distinct.withColumn("vector", _whiten_column(distinct, model)), "whitened"
    )
    return unpack_row(
        keyed.drop("vector").join(whitened, "key", "left"), whitened=col("vector")
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, folder: str) -> None:
    """Write `model` at full precision to a new Parquet table with one row per dimension."""
    moments = model.moments
    variances = model.variances.tolist()
    dimensions = zip(
        moments.sums, moments.covariance.tolist(), model.components.tolist()
    )
    rows = [
        (dim_idx, moments.n, str(total), covariances, loadings, variances)
        for dim_idx, (total, covariances, loadings) in enumerate(dimensions)
    ]
    spark.createDataFrame(rows, _MODEL_SCHEMA).write.parquet(folder)


def load_whitening(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load a model written to `folder` by `save_whitening`."""
    rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(folder).collect())
    if not rows:
        return fit_whitening(Moments(0, [], np.zeros((0, 0))))
    _, counts, totals, covariance, components, variances = zip(*rows)
    moments = Moments(counts[0], [*map(Fraction, totals)], np.array(covariance))
    return WhiteningModel(moments, np.array(variances[0]), np.array(components))


def compute_moments(weighted_vectors: DataFrame) -> Moments:
    """Compute the moments of equal-length `vector`s by `weight`, centring before multiplying."""
    is_integral = isinstance(
        weighted_vectors.schema["vector"].dataType.elementType, IntegralType
    )
    value_expr = "CAST(value AS DECIMAL(19, 0))" if is_integral else "double(value)"
    exploded = weighted_vectors.selectExpr(
        "weight", "posexplode(vector) AS (place, value)"
    )
    dim_sums = aggregate_by(
        exploded, ["place"], n="sum(weight)", total=f"sum(weight * {value_expr})"
    )
    totals = sorted(dim_sums.collect())
    if not totals:
        return Moments(0, [], np.zeros((0, 0)))
    n = totals[0].n
    sums = [Fraction(row.total) for row in totals]
    return Moments(
        n, sums, _compute_scatter_matrix(weighted_vectors, _mean(sums, n)) / n
    )


def fit_whitening(moments: Moments, n_components: int | None = None) -> WhiteningModel:
    """Fit PCA on `moments`, flipping signs so each component's largest loading is positive."""
    variances, components = np.linalg.eigh(moments.covariance)
    has_variance = variances > _MIN_VARIANCE * variances.max(initial=0)
    top_indices = np.flatnonzero(has_variance)[::-1][:n_components]
    signs = [np.sign(max(components[:, i], key=abs)) for i in top_indices]
    return WhiteningModel(
        moments, variances[top_indices], components[:, top_indices] * signs
    )


def _is_valid_vector(column: str) -> Column:
    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return is_finite & (size(column) > 0)


def _deduplicate_vectors(keyed: DataFrame, weight_expr: str) -> DataFrame:
    """Return the `key`, `vector` and `weight` of each distinct vector of the most common length."""
    valid = keyed.filter("vector IS NOT NULL")
    grouped = aggregate_by(
        valid, ["key", "vector"], weight=weight_expr, n_rows="count(*)"
    )
    distinct = materialize(grouped, "distinct-vectors")
    length_counts = aggregate_by(
        distinct, ["size(vector) AS width"], n_rows="sum(n_rows)"
    )
    (n_dims,) = length_counts.selectExpr(
        "max_by(width, struct(n_rows, -width))"
    ).first()
    return distinct.filter(size("vector") == n_dims).drop("n_rows")


def _mean(sums: list[Fraction], n: int) -> np.ndarray:
    return np.array([total / n for total in sums], np.float64)


def _centre_vectors(vectors: pa.Array, mean: np.ndarray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), len(mean)) - mean


def _compute_scatter_matrix(
    weighted_vectors: DataFrame, mean: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the outer products of the centred vectors."""
    n_dims = len(mean)

    def compute_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((n_dims, n_dims))
        for batch in batches:
            centred = _centre_vectors(batch["vector"], mean)
            scatter += (centred.T * batch["weight"].to_numpy()) @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "share": scatter.ravel()[flat_indices]}
        )

    partials = weighted_vectors.select("vector", "weight").mapInArrow(
        compute_partial, "cell bigint, share double"
    )
    totals = aggregate_by(partials, ["cell"], total="sum(share)").toArrow()
    upper = np.zeros((n_dims, n_dims))
    upper.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return upper + np.triu(upper, 1).T


def _whiten_column(vectors: DataFrame, model: WhiteningModel) -> Column:
    whitening_matrix = model.components / np.sqrt(model.variances)
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (model.moments.mean, whitening_matrix)
    )

    def transform(batch: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        whitened = _centre_vectors(batch, mean) @ projection
        return to_list_array(
            whitened.ravel(), np.arange(len(batch) + 1) * projection.shape[1]
        )

    return arrow_udf(transform, "array<double>")("vector")
