"""PCA whitening for embeddings: centre them, project onto the top principal components and scale to unit variance.

Fitting takes two passes, one for the mean and one for the covariance. Tasks emit only partial sums, so the
driver collects just one d x d matrix (d being the dimension), from which ``Spectrum`` extracts the components.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loangauge.llm.batches import matrix_to_list_array
from loangauge.llm.spectrum import Spectrum
from loangauge.sources.files import Location


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` (exact for integers) and ``covariance`` of a set of vectors."""

    count: int
    sums: tuple[Decimal | float, ...]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums], float)

    @property
    def is_exact(self) -> bool:
        return all(isinstance(total, Decimal) for total in self.sums)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of vectors, allowing incremental updates without rescanning the table."""
        if not self.count or not other.count:
            return self if self.count else other
        if len(self.sums) != len(other.sums):
            raise ValueError(
                f"Vectors of {len(self.sums)} and of {len(other.sums)} entries have no common moments"
            )
        count = self.count + other.count
        sum_type = Decimal if self.is_exact and other.is_exact else float
        sum_pairs = [
            (sum_type(sum_a), sum_type(sum_b))
            for sum_a, sum_b in zip(self.sums, other.sums)
        ]
        mean_diff = np.array(
            [sum_a / self.count - sum_b / other.count for sum_a, sum_b in sum_pairs],
            float,
        )
        weight_a = self.count / count
        weight_b = other.count / count
        covariance = (
            weight_a * self.covariance
            + weight_b * other.covariance
            + weight_a * weight_b * np.outer(mean_diff, mean_diff)
        )
        return Moments(count, tuple(map(sum, sum_pairs)), covariance)


@dataclass(frozen=True)
class Whitening:
    """A whitening model: fitted ``moments``, top ``eigenvalues``, and unit eigenvectors as columns of ``basis``."""

    moments: Moments
    eigenvalues: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, stats: Moments, max_components: int = 32) -> "Whitening":
        """Build a model from precomputed moments, keeping only the top components with non-zero variance."""
        spectrum = Spectrum(stats.covariance)
        # Rounding error in the mean gives even identical vectors a small non-zero variance.
        noise_floor = np.square(1e3 * np.spacing(stats.mean)).sum()
        rank = spectrum.count_above(max(spectrum.resolution, noise_floor))
        return cls(stats, *spectrum.leading(min(max_components, rank)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Restore a saved model bit for bit, so new vectors get the same components with the same signs."""
        state = json.loads(Location(spark, path).read_text())
        sums = tuple(map(Decimal if state["is_exact"] else float, state["sums"]))
        eigenvalues = np.array(state["eigenvalues"])
        stats = Moments(
            state["count"],
            sums,
            np.reshape(state["covariance"], (len(sums), len(sums))),
        )
        return cls(
            stats,
            eigenvalues,
            np.reshape(state["basis"], (len(sums), len(eigenvalues))),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, atomically replacing any existing one."""
        stats = self.moments
        arrays = {
            "covariance": stats.covariance,
            "eigenvalues": self.eigenvalues,
            "basis": self.basis,
        }
        state = {
            "count": stats.count,
            "is_exact": stats.is_exact,
            "sums": list(map(str, stats.sums)),
        }
        Location(spark, path).replace_text(
            json.dumps(state | arrays, default=np.ndarray.tolist)
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)

    def apply(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add a ``whitened`` array column with one element per component, without a shuffle.

        The result is null if the vector is null, contains a null or non-finite element, or does not match
        the fitted dimension. Other columns are unchanged, and empty input produces empty output.
        """
        mean = self.moments.mean
        projection = self.basis / np.sqrt(self.eigenvalues)

        def project(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            whitened = matrix_to_list_array(
                (_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
            )
            return whitened.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        valid_vector = F.when(
            _is_finite(vector_col) & (F.size(vector_col) == len(mean)),
            F.col(vector_col),
        )
        return df.withColumn(
            "whitened", F.arrow_udf(project, "array<double>")(valid_vector)
        )

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        covariance = moments(self.apply(df, vector_col), "whitened").covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def fit_whitening(
    df: DataFrame, max_components: int = 32, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening model with up to ``max_components`` components on all valid vectors (see ``moments``).

    Zero-variance directions cannot be whitened and are dropped, so empty input or identical vectors yield
    no components. Components with equal variance are orthogonal, but their order is arbitrary.
    """
    return Whitening.of(moments(df, vector_col), max_components)


def moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, including duplicates. Vectors are centred before multiplying.

    Null and empty vectors are skipped, as are those with a null or non-finite element. If lengths differ, only
    the most common length is used, with ties going to the longer. The covariance is the population covariance.
    """
    vectors_df = df.select(F.col(vector_col).alias("vector")).filter(
        _is_finite("vector")
    )
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    element = F.col("entry").cast("decimal(28,0)" if is_integral else "double")
    modal_length_row = (
        vectors_df.select(
            F.size("vector").alias("length"),
            F.posexplode("vector").alias("place", "entry"),
        )
        .groupBy("length", "place")
        .agg(F.count("*").alias("vectors"), F.sum(element).alias("total"))
        .groupBy("vectors", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias(
                "sums"
            )
        )
        .orderBy(F.desc("vectors"), F.desc("length"))
        .first()
    )
    if modal_length_row is None:
        return Moments(0, (), np.zeros((0, 0)))
    count, dim, sums = modal_length_row
    mean = np.array([total / count for total in sums], float)
    return Moments(
        count,
        tuple(sums),
        _compute_scatter_matrix(vectors_df.filter(F.size("vector") == dim), mean)
        / count,
    )


def _compute_scatter_matrix(vectors_df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the centred vectors' outer products. Each task emits an upper triangle, and these are summed element-wise."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch["vector"], len(mean)) - mean
            scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.ravel()[flat_indices]}
        )

    flat_indices, products = (
        vectors_df.mapInArrow(aggregate_partition, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((len(mean), len(mean)))
    upper.flat[flat_indices.to_numpy()] = products.to_numpy()
    return upper + np.triu(upper, 1).T


def _is_finite(vector_col: str) -> Column:
    """Check that a vector is non-empty and all its elements are non-null and finite.

    Spark orders NaN above infinity, so checking the minimum and maximum also catches NaN.
    """
    is_bounded = (F.array_min(vector_col) > -np.inf) & (
        F.array_max(vector_col) < np.inf
    )
    return is_bounded & F.forall(vector_col, F.isnotnull)


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), dim)
    )
