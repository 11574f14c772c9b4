"""Linear algebra on columns of equal-length arrays without nulls. Only ``dim`` x ``dim`` matrices are collected."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, expr, lit, zip_with


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def vector_literal(vector: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in vector.tolist())})")


def l2_normalize(df: DataFrame, column: str, norm_col: str) -> DataFrame:
    """Divide the array ``column`` by its L2 norm, which is stored in ``norm_col``. Zero vectors are left unchanged."""
    with_norm = df.withColumn(
        norm_col, expr(f"sqrt(aggregate({column}, 0D, (total, x) -> total + x * x))")
    )
    return with_norm.withColumn(
        column,
        expr(f"if({norm_col} > 0, transform({column}, x -> x / {norm_col}), {column})"),
    )


def multiply_by_matrix(column: Column | str, matrix: np.ndarray) -> Column:
    """Multiply each row vector by ``matrix``."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        product = vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        return pa.FixedSizeListArray.from_arrays(product.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return multiply(column)


def sparse_to_dense(indices: Column | str, values: Column | str, dim: int) -> Column:
    """Build dense arrays of length ``dim`` with ``values`` at the 0-based ``indices`` and zeros elsewhere."""

    @arrow_udf("array<double>")
    def scatter(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        matrix = np.zeros((len(index_lists), dim))
        matrix[
            index_lists.value_parent_indices().to_numpy(),
            index_lists.flatten().to_numpy(),
        ] = value_lists.flatten().to_numpy()
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), dim).cast(
            pa.list_(pa.float64())
        )

    return scatter(indices, values)


def principal_axes(
    df: DataFrame, column: str, dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvectors (as columns) and eigenvalues of the uncentered Gram matrix.

    Each task computes a partial ``dim`` x ``dim`` Gram matrix, and Spark sums the partial results.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(-1, dim)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "share": gram.ravel()})

    partial_sums = df.select(column).mapInArrow(
        compute_partial_gram, "cell bigint, share double"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("share").alias("total")).toArrow()
    )
    gram = np.zeros(dim * dim)
    gram[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(dim, dim))
    return eigenvectors[:, ::-1][:, :k], eigenvalues[::-1][:k]
