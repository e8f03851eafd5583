"""Multivariate anomaly detection for sales whose features are unusual in combination, even if none is extreme."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.operators.aggregation import summarize
from homemarket.operators.sizing import join_lookup
from homemarket.session import create_small_dataframe
from homemarket.sources.scratch import materialize

# Sale features, transformed to be approximately normally distributed. Invalid values become null.
ANOMALY_FEATURES = {
    "close_price": "ln(close_price)",
    "living_area": "ln(living_area)",
    "bedrooms_total": "IF(bedrooms_total >= 0, bedrooms_total, NULL)",
    "bathrooms_total_integer": "IF(bathrooms_total_integer >= 0, bathrooms_total_integer, NULL)",
    "days_on_market": "IF(days_on_market >= 0, log1p(days_on_market), NULL)",
    "close_to_list_ratio": "ln(close_price) - ln(list_price)",
}
_FEATURE_INDICES = range(len(ANOMALY_FEATURES))

# Prior strength: the mean of a group with this many sales is shrunk halfway towards the overall level.
_PRIOR_SALES = 2

# Lower bound on the standard deviation, to handle constant features.
_MIN_DEVIATION = 0.01


def score_anomalies(
    sales: DataFrame, group_cols: tuple[str, ...] = ("postal_code", "property_sub_type")
) -> DataFrame:
    """Add ``unusual_score`` and ``main_reason``, the feature least consistent with the sale's other features.

    Features are first centred within each of ``group_cols``. The score is the Mahalanobis distance over the sale's
    non-null features, converted to a z-score so that it is comparable however many features are missing: about 0.1%
    of normal sales score above 3. The score is null if all features are null.
    """
    df = materialize(
        sales.selectExpr(
            "*",
            *(f"{expr} AS _t{i}" for i, expr in enumerate(ANOMALY_FEATURES.values())),
        )
    )
    df = _centre_on_median(df)
    for group_col in group_cols:
        df = materialize(_adjust_for_context(df, group_col))

    non_null_mask = " + ".join(
        f"IF(_t{i} IS NULL, 0, {1 << i})" for i in _FEATURE_INDICES
    )
    gradients = [
        " + ".join(
            f"_p{min(i, j)}{max(i, j)} * coalesce(_t{j}, 0)" for j in _FEATURE_INDICES
        )
        for i in _FEATURE_INDICES
    ]
    squared_distance = " + ".join(
        f"coalesce(_t{i}, 0) * _pull{i}" for i in _FEATURE_INDICES
    )
    residuals = ", ".join(
        f"struct(try_divide(abs(_pull{i}), sqrt(_p{i}{i})) AS misfit, '{name}' AS trait)"
        for i, name in enumerate(ANOMALY_FEATURES)
    )
    # Wilson and Hilferty (1931): the cube root of a chi-squared variable is approximately normal.
    variance = "try_divide(2D, 9 * bit_count(_known))"
    score = f"(cbrt(try_divide({squared_distance}, bit_count(_known))) - 1 + {variance}) / sqrt({variance})"
    return (
        df.withColumn("_known", F.expr(non_null_mask))
        .join(F.broadcast(_precision_matrices(df)), "_known")
        .selectExpr(
            "*", *(f"{gradient} AS _pull{i}" for i, gradient in enumerate(gradients))
        )
        .selectExpr(
            *sales.columns,
            f"{score} AS unusual_score",
            f"IF(_known > 0, array_max(array({residuals})).trait, NULL) AS main_reason",
        )
    )


def _centre_on_median(df: DataFrame) -> DataFrame:
    """Centre each feature on its median, and flag sales without extreme outliers as ``_typical`` for fitting."""
    quantiles = df.selectExpr(
        *(
            f"approx_percentile(_t{i}, array(0.05, 0.5, 0.95), 500)"
            for i in _FEATURE_INDICES
        )
    ).first()
    quantiles = [values or [0.0, 0.0, 0.0] for values in quantiles]
    in_range = (
        f"(abs(_t{i} - ({p50!r}D)) > {1.5 * (p95 - p05)!r}D) IS NOT TRUE"
        for i, (p05, p50, p95) in enumerate(quantiles)
    )
    centred = {
        f"_t{i}": F.expr(f"_t{i} - ({p50!r}D)")
        for i, (_, p50, _) in enumerate(quantiles)
    }
    return df.withColumn("_typical", F.expr(" AND ".join(in_range))).withColumns(
        centred
    )


def _adjust_for_context(df: DataFrame, group_col: str) -> DataFrame:
    mean_exprs = {
        f"_level{i}": f"sum(_t{i}) / (count(_t{i}) + {_PRIOR_SALES})"
        for i in _FEATURE_INDICES
    }
    group_means = summarize(df.filter("_typical"), [group_col], **mean_exprs)
    centred = {
        f"_t{i}": F.expr(f"_t{i} - coalesce(_level{i}, 0)") for i in _FEATURE_INDICES
    }
    return (
        join_lookup(df, group_means, [group_col]).withColumns(centred).drop(*mean_exprs)
    )


def _covariance(df: DataFrame) -> np.ndarray:
    """Estimate the feature covariance matrix from the ``_typical`` sales, using pairwise-complete observations.

    A pairwise estimate may not be positive definite, and any sale would look extreme along a zero-variance direction.
    The eigenvalues of the correlation matrix are therefore floored at the sampling error of a correlation.
    """
    products = (
        f"coalesce(avg(_t{min(pair)} * _t{max(pair)}), 0)"
        for pair in itertools.product(_FEATURE_INDICES, repeat=2)
    )
    count, *moments = df.filter("_typical").selectExpr("count(*)", *products).first()
    covariance = np.reshape(moments, (len(ANOMALY_FEATURES), len(ANOMALY_FEATURES)))
    stddevs = np.maximum(np.sqrt(np.diag(covariance)), _MIN_DEVIATION)
    scale = np.outer(stddevs, stddevs)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / scale)
    return (
        eigenvectors
        @ np.diag(np.maximum(eigenvalues, (count + 1) ** -0.5))
        @ eigenvectors.T
        * scale
    )


def _precision_matrices(df: DataFrame) -> DataFrame:
    """Return the zero-padded inverse covariance matrix for each of the 64 possible sets of non-null features."""
    covariance = _covariance(df)
    upper_triangle = list(itertools.combinations_with_replacement(_FEATURE_INDICES, 2))
    matrices = []
    for non_null_mask in range(1 << len(ANOMALY_FEATURES)):
        block = np.ix_(*[[i for i in _FEATURE_INDICES if non_null_mask >> i & 1]] * 2)
        precision = np.zeros_like(covariance)
        precision[block] = np.linalg.inv(covariance[block])
        matrices.append((non_null_mask, *(precision[pair] for pair in upper_triangle)))
    fields_ddl = ", ".join(f"_p{i}{j} double" for i, j in upper_triangle)
    return create_small_dataframe(
        df.sparkSession, matrices, f"_known int, {fields_ddl}"
    )
