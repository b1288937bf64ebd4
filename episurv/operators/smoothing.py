"""Savitzky-Golay smoothing as native window expressions.

The least-squares polynomial over a window is a sum of discrete orthogonal polynomials (Gorry, 1990), and
each coefficient is a fixed weighted sum of the window's values. Every row computes the coefficients of the
window centred on it. Rows near a series boundary reuse those of the first or last full window and evaluate the
polynomial off-centre, which avoids edge bias on the most recent days, the ones users care about most.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.operators.timeseries import SeriesSpec


def savgol_smooth(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    output_col: str,
    *,
    window: int,
    degree: int,
) -> DataFrame:
    """Smooth ``value_col`` within each series and add the result as ``output_col``.

    Rows are treated as evenly spaced regardless of their dates. Null values are skipped and stay null, and a
    series with fewer than ``window`` non-null values gets only nulls.
    """
    if window % 2 == 0 or not 0 <= degree < window:
        raise ValueError(
            f"window must be odd and greater than degree, got {window} and {degree}"
        )
    split_series = SeriesSpec((*series.keys, "_skipped"), series.day)
    numbered_df = df.withColumn("_skipped", F.col(value_col).isNull()).withColumns(
        {
            "_row": F.row_number().over(split_series.ordered),
            "_rows": F.count(value_col).over(split_series.whole),
        }
    )
    if degree == window - 1:
        # The polynomial passes through every point, so skip the fit to avoid floating-point noise.
        fitted_df = numbered_df
        smoothed = F.col(value_col)
    else:
        basis = _orthonormal_polynomials(window, degree)
        fitted_df = _with_coefficients(numbered_df, split_series, value_col, basis)
        smoothed = _fitted_value(split_series, basis)
    result_df = fitted_df.withColumn(
        output_col, F.when(F.col("_rows") >= window, smoothed)
    )
    return result_df.select(*dict.fromkeys([*df.columns, output_col]))


def _orthonormal_polynomials(window: int, degree: int) -> list[list[float]]:
    """Evaluate the orthonormal polynomials of degree 0 to ``degree`` at each point of a window."""
    powers = np.vander(np.linspace(-1.0, 1.0, window), degree + 1, increasing=True)
    return np.linalg.qr(powers).Q.T.tolist()


def _with_coefficients(
    df: DataFrame, series: SeriesSpec, value_col: str, basis: list[list[float]]
) -> DataFrame:
    """Project the window centred on each row onto the basis. Coefficients are null where the window is incomplete."""
    window = len(basis[0])
    window_spec = series.ordered
    neighbours = {
        f"_y{i}": F.lead(value_col, i - window // 2).over(window_spec)
        for i in range(window)
    }
    coefficients = {
        f"_c{power}": F.expr(
            " + ".join(f"_y{i} * {weight!r}D" for i, weight in enumerate(polynomial))
        )
        for power, polynomial in enumerate(basis)
    }
    return df.withColumns(neighbours).withColumns(coefficients).drop(*neighbours)


def _fitted_value(series: SeriesSpec, basis: list[list[float]]) -> Column:
    """Evaluate the polynomial of the nearest full window at each row."""
    window, full_frame = len(basis[0]), series.whole
    half_window = window // 2
    rows_before = F.col("_row") - 1
    rows_after = F.col("_rows") - F.col("_row")
    near_start = rows_before < half_window
    near_end = rows_after < half_window
    window_index = (
        F.when(near_start, rows_before)
        .when(near_end, window - 1 - rows_after)
        .otherwise(half_window)
    )
    terms = []
    for power, polynomial in enumerate(basis):
        row_coefficient = F.col(f"_c{power}")
        coefficient = (
            F.when(
                near_start, F.first(row_coefficient, ignorenulls=True).over(full_frame)
            )
            .when(near_end, F.last(row_coefficient, ignorenulls=True).over(full_frame))
            .otherwise(row_coefficient)
        )
        basis_values = F.expr(
            f"array({', '.join(f'{weight!r}D' for weight in polynomial)})"
        )
        terms.append(coefficient * F.get(basis_values, window_index))
    return sum(terms[1:], terms[0])
