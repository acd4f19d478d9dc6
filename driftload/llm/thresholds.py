"""Training data collection and split threshold search shared by the rule and tree learners."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.llm.corpus import bounded_sample


class CandidateSplits(NamedTuple):
    """Candidate thresholds for one feature, with the total and positive row counts below each."""

    thresholds: np.ndarray
    rows_below: np.ndarray
    positives_below: np.ndarray


def find_candidate_splits(
    values: np.ndarray, is_positive: np.ndarray
) -> CandidateSplits:
    """Return candidate splits at the midpoints between consecutive distinct sorted values."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    split_idx = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
    return CandidateSplits(
        (sorted_values[split_idx] + sorted_values[split_idx + 1]) / 2,
        split_idx + 1,
        np.cumsum(is_positive[order])[split_idx],
    )


def collect_training_matrix(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, limit: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and boolean labels for up to ``limit`` complete rows, in sorted order."""
    numeric_df = df.select(
        *(F.col(name).cast("double") for name in (*feature_cols, label_col))
    ).dropna()
    sample = sorted(bounded_sample(numeric_df, limit, seed).collect())
    matrix = np.array(sample, dtype=float).reshape(-1, len(feature_cols) + 1)
    return matrix[:, :-1], matrix[:, -1] != 0
