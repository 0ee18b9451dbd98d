"""Principal factors of daily returns across all coins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.vectors import to_dense_returns
from marketlake.market.returns import build_return_vectors


def _compute_gram_entries(vectors: DataFrame) -> DataFrame:
    """Compute the Gram matrix of the coins-by-dates returns, one row per upper-triangle entry."""

    def compute_partial_grams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            days, matrix = to_dense_returns(batch)
            i, j = np.triu_indices(len(days))
            yield pd.DataFrame(
                {"x": days[i], "y": days[j], "product": (matrix.T @ matrix)[i, j]}
            )

    partials = vectors.select("days", "returns").mapInPandas(
        compute_partial_grams, "x int, y int, product double"
    )
    return partials.groupBy("x", "y").agg(F.sum("product").alias("product"))


def compute_principal_factors(
    silver: DataFrame, num_factors: int = 3, min_returns: int = 30
) -> DataFrame:
    """Compute the leading right singular vectors of the return matrix, one ``loading`` per date.

    Returns are aggregated on the cluster into a dates-by-dates Gram matrix, whose size does not
    depend on the number of coins. Only that matrix is collected to the driver and decomposed.
    """
    entries = _compute_gram_entries(build_return_vectors(silver, min_returns)).toArrow()
    x, y, product = (entries[name].to_numpy() for name in ("x", "y", "product"))
    days = np.unique(x)
    gram = np.zeros((len(days), len(days)))
    gram[np.searchsorted(days, x), np.searchsorted(days, y)] = product
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="U")
    trace = np.trace(gram)

    # Drop eigenvalues within floating-point error of 0, which lie beyond the rank of the matrix.
    top_indices = np.argsort(-eigenvalues)[:num_factors]
    top_indices = top_indices[
        eigenvalues[top_indices] > trace * len(days) * np.finfo(float).eps
    ]
    # A factor's sign is arbitrary; make its loadings sum to 0 or more for deterministic results.
    loadings = eigenvectors[:, top_indices].T
    loadings *= np.where(loadings.sum(axis=1, keepdims=True) < 0, -1, 1)
    columns = {
        "factor_no": np.arange(1, len(top_indices) + 1, dtype="int32").repeat(
            len(days)
        ),
        "snapshot_date": np.tile(days, len(top_indices)).astype("datetime64[D]"),
        "variance_share": (eigenvalues[top_indices] / trace).repeat(len(days)),
        "loading": loadings.ravel(),
    }
    return silver.sparkSession.createDataFrame(pa.table(columns))
