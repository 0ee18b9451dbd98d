"""Shared NumPy helper for tasks that process return vectors."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_dense_returns(coins_pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Convert sparse return vectors to their distinct days and a zero-filled coin-by-day matrix."""
    days, col_indices = np.unique(
        np.concatenate(coins_pdf["days"].to_numpy()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(coins_pdf)), coins_pdf["days"].map(len))
    matrix = np.zeros((len(coins_pdf), len(days)))
    matrix[row_indices, col_indices] = np.concatenate(coins_pdf["returns"].to_numpy())
    return days, matrix
