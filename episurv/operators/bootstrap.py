"""Bootstrap confidence bands (Efron, 1979) for many series in parallel.

Resamples are drawn inside the task that processes a series (one row per day), which avoids shuffling a
thousand copies of the table. Draws depend only on the seed and the series key, so results are unaffected by
task retries, partitioning or the presence of other series.
"""

import hashlib
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from episurv.operators.partitioning import repartition_by_key
from episurv.operators.timeseries import SeriesSpec
from episurv.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def make_keyed_rng(seed: int, key: tuple) -> np.random.Generator:
    """Return a random generator seeded deterministically from ``seed`` and a group key."""
    digest = hashlib.sha256(repr([seed, *map(str, key)]).encode()).digest()
    return np.random.default_rng(int.from_bytes(digest))


def bootstrap_trailing_mean(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    window_size: int,
    quantiles: Mapping[str, float],
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Add a column per entry in ``quantiles`` with that bootstrap quantile of the trailing mean of ``value_col``.

    Each resample draws as many rows as the series has, with replacement, and sorts them by date. The quantiles
    at position i are assigned to the i-th day of the series. They are null if the series contains a null value.
    """
    day_col = series.day

    def add_quantile_columns(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(day_col)
        observed = pdf[value_col].to_numpy(float)
        n_rows = len(pdf)
        sample_idx = np.sort(
            make_keyed_rng(seed, key).integers(n_rows, size=(n_resamples, n_rows)),
            axis=1,
        )
        padded = np.pad(observed[sample_idx], [(0, 0), (window_size - 1, 0)])
        sums = np.lib.stride_tricks.sliding_window_view(
            padded, window_size, axis=1
        ).sum(axis=2)
        # Clip because floating-point error can push the mean of equal values just outside the observed range.
        means = np.clip(
            sums / np.minimum(np.arange(1, n_rows + 1), window_size),
            observed.min(),
            observed.max(),
        )
        return pdf.assign(
            **dict(
                zip(
                    quantiles,
                    np.quantile(means, list(quantiles.values()), axis=0),
                    strict=True,
                )
            )
        )

    schema = StructType(
        [*df.schema, *[StructField(name, DoubleType()) for name in quantiles]]
    )
    return (
        repartition_by_key(df, *series.keys)
        .groupBy(*series.keys)
        .applyInPandas(add_quantile_columns, schema)
    )
