"""Least-squares regression per market. Sales are pre-aggregated so that a large market can't overload one task."""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.operators.aggregation import summarize

# A feature is considered collinear if the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Mapping[str, str]
) -> DataFrame:
    """Fit OLS per group, returning ``row_count``, ``intercept``, one coefficient per feature and ``r_squared``.

    ``target`` and the values of ``features`` must be non-null SQL expressions. Results are null if there is no unique
    solution. A single aggregation computes the covariance matrix, followed by Gauss-Jordan elimination on its columns.
    """
    variables = [*features.values(), target]
    target_idx = len(features)
    indices = range(target_idx + 1)
    moments = summarize(
        df,
        keys,
        row_count="count(*)",
        **{f"mean{i}": f"avg({variables[i]})" for i in indices},
        **{f"varies{i}": f"min({variables[i]}) < max({variables[i]})" for i in indices},
        **{
            f"cov{i}_{j}": f"covar_pop({variables[i]}, {variables[j]})"
            for i, j in itertools.combinations_with_replacement(indices, 2)
        },
    )
    system = moments.selectExpr(
        "*",
        *(f"cov{min(i, j)}_{max(i, j)} AS m{i}_{j}" for i in indices for j in indices),
    )
    for k in range(target_idx):
        pivot = f"IF(varies{k} AND m{k}_{k} > {_COLLINEARITY_TOLERANCE}D * cov{k}_{k}, m{k}_{k}, NULL)"
        eliminated = (
            f"{f'm{k}_{j}' if i == k else f'm{i}_{j} - m{i}_{k} * m{k}_{j}'} / {pivot} AS m{i}_{j}"
            for i in indices
            for j in indices[k + 1 :]
        )
        system = system.selectExpr(*moments.columns, *eliminated)

    slopes = [f"m{i}_{target_idx}" for i in range(target_idx)]
    return system.selectExpr(
        *keys,
        "row_count",
        f"mean{target_idx} - ({' + '.join(f'{slope} * mean{i}' for i, slope in enumerate(slopes))}) AS intercept",
        *(f"{slope} AS {name}" for slope, name in zip(slopes, features)),
        f"IF(varies{target_idx}, 1 - try_divide(m{target_idx}_{target_idx}, cov{target_idx}_{target_idx}), NULL) AS r_squared",
    )


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Compute a quarterly price index per county from ``resale_pairs``, following Bailey, Muth and Nourse (1963).

    The quarter that appears in the most pairs is the base (100). Quarters not connected to it by a chain of pairs are
    not comparable and are dropped. Each county's task receives one row per pair of quarters, regardless of volume.
    """

    def quarter_expr(date_col: str) -> str:
        return f"concat(year({date_col}), '-Q', quarter({date_col}))"

    def fit_index(edges: pd.DataFrame) -> pd.DataFrame:
        quarter_codes, quarters = pd.factorize(
            pd.concat([edges.earlier, edges.later]), sort=True
        )
        earlier, later = np.split(quarter_codes, 2)
        adjacency = np.zeros((len(quarters), len(quarters)))
        adjacency[earlier, later] = edges.pair_count
        adjacency += adjacency.T
        degrees = adjacency.sum(axis=1)
        growth = np.bincount(later, edges.log_growth, len(quarters)) - np.bincount(
            earlier, edges.log_growth, len(quarters)
        )

        is_base = np.arange(len(quarters)) == degrees.argmax()
        connected = frontier = is_base
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~connected
            connected = connected | frontier

        is_free = connected & ~is_base
        log_index = np.zeros(len(quarters))
        log_index[is_free] = np.linalg.solve(
            (np.diag(degrees) - adjacency)[np.ix_(is_free, is_free)], growth[is_free]
        )
        index = {
            "sale_quarter": quarters,
            "pair_count": degrees.astype("int64"),
            "price_index": 100 * np.exp(log_index),
        }
        return pd.DataFrame(
            {"county_or_parish": edges.county_or_parish.iloc[0], **index}
        )[connected]

    return (
        pairs.where("county_or_parish IS NOT NULL")
        .groupBy(
            "county_or_parish",
            F.expr(f"{quarter_expr('previous_close_day')} AS earlier"),
            F.expr(f"{quarter_expr('close_day')} AS later"),
        )
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr("sum(ln(resale_ratio)) AS log_growth"),
        )
        .where("earlier != later")
        .groupBy("county_or_parish")
        .applyInPandas(
            fit_index,
            "county_or_parish string, sale_quarter string, pair_count bigint, price_index double",
        )
    )
