"""Correlations between numeric fields, by value (Pearson) and by exact rank (Spearman)."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from homemarket.functions import quoted
from homemarket.operators.aggregation import summarize, summarize_each
from homemarket.operators.cleaning import parse_numbers
from homemarket.operators.quantiles import LOGARITHMIC_BIN
from homemarket.operators.sizing import MeasuredTable, join_lookup, ensure_parallelism
from homemarket.schema import require_columns
from homemarket.session import create_small_dataframe
from homemarket.sources.scratch import materialize

_PAIR_SCHEMA = "pair string, field_a string, field_b string, pair_count bigint, value_spreads double, rank_spreads double"
_EMPTY_MOMENTS = Row(row_count=0, mean=0.0, value_spread=0.0, rank_spread=0.0)


def correlations(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ``pair_count``, ``value_correlation`` and ``rank_correlation`` for each pair ``field_a < field_b``.

    Each pair uses only the rows where both fields are finite and is ranked within those rows; ties get their average
    rank. Both correlations are null if either field is constant over those rows.

    Means and spreads are derived from value counts, so the row-level aggregation sums only two products per pair.
    """
    spark, fields = df.sparkSession, sorted(fields)
    require_columns(df, fields, "correlating")
    field_indices = range(len(fields))
    numeric_df = parse_numbers(
        ensure_parallelism(df.select(*map(quoted, fields))), fields
    )
    rows = materialize(numeric_df.toDF(*(f"value{i}" for i in field_indices)))
    count_columns = [f"with{i}" for i in field_indices]
    counts = materialize(_pairwise_value_counts(rows, count_columns))
    ranks = materialize(_pairwise_ranks(counts, count_columns))

    # Scale by the maximum absolute value so the squares don't overflow. This does not affect the correlations.
    field_stats = summarize(
        counts, ["field"], values="count(*)", largest="max(abs(value))"
    ).collect()
    distinct_counts = {i: distinct_count for i, distinct_count, _ in field_stats}
    max_abs_values = {i: value for i, _, value in field_stats}
    scales = [max_abs_values.get(i) or 1.0 for i in field_indices]
    for i in field_indices:
        field_ranks = ranks.filter(f"field = {i}").selectExpr(
            f"value AS value{i}", f"ranks AS ranks{i}"
        )
        distinct_count = distinct_counts.get(i, 0)
        rows = join_lookup(
            rows,
            MeasuredTable(
                field_ranks, distinct_count, distinct_count * 8 * (len(fields) + 4)
            ),
            [f"value{i}"],
        )
    rows = rows.withColumns(
        {f"value{i}": F.col(f"value{i}") / scales[i] for i in field_indices}
    )

    moments = _pairwise_moments(counts, count_columns, scales)
    pairs, products = [], {}
    for a, b in combinations(field_indices, 2):
        pair = f"{a}-{b}"
        moments_a = moments.get((a, b), _EMPTY_MOMENTS)
        moments_b = moments.get((b, a), _EMPTY_MOMENTS)
        mean_rank = (moments_a.row_count + 1) / 2
        products[pair] = {
            "value_products": f"sum((value{a} - {moments_a.mean!r}D) * (value{b} - {moments_b.mean!r}D))",
            "rank_products": f"sum((ranks{a}[{b}] - {mean_rank!r}D) * (ranks{b}[{a}] - {mean_rank!r}D))",
        }
        spreads = (
            moments_a.value_spread * moments_b.value_spread,
            moments_a.rank_spread * moments_b.rank_spread,
        )
        pairs.append((pair, fields[a], fields[b], moments_a.row_count, *spreads))
    pair_stats = create_small_dataframe(spark, pairs, _PAIR_SCHEMA).join(
        summarize_each(rows, "pair", products), "pair"
    )
    return pair_stats.selectExpr(
        "field_a",
        "field_b",
        "pair_count",
        # Rounding error in the mean can give a constant field a tiny value spread, but its rank spread is always zero.
        "IF(rank_spreads > 0, try_divide(value_products, value_spreads), NULL) AS value_correlation",
        "try_divide(rank_products, rank_spreads) AS rank_correlation",
    )


def _pairwise_value_counts(rows: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """For each ``field`` index and ``value``, count the rows where each paired field is non-null."""
    unpivoted_df = rows.selectExpr(
        "*", f"posexplode(array({', '.join(rows.columns)})) AS (field, value)"
    )
    return summarize(
        unpivoted_df.filter("value IS NOT NULL"),
        ["field", "value"],
        **{
            count_column: f"count({column})"
            for count_column, column in zip(count_columns, rows.columns)
        },
    )


def _pairwise_ranks(counts: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """For each ``field`` index and ``value``, compute average ``ranks`` over rows where each paired field is non-null.

    Cumulative counts are computed across narrow value bins and then within each bin, so no task sorts a whole field.
    """
    counts = counts.selectExpr("*", f"{LOGARITHMIC_BIN} AS bin")
    bin_offsets = summarize(
        counts,
        ["field", "bin"],
        **{column: f"sum({column})" for column in count_columns},
    ).selectExpr(
        "field",
        "bin",
        *(
            f"sum({c}) OVER (PARTITION BY field ORDER BY bin) - {c} AS below_{c}"
            for c in count_columns
        ),
    )
    bin_window = "OVER (PARTITION BY field, bin ORDER BY value)"
    ranks_sql = ", ".join(
        f"below_{c} + sum({c}) {bin_window} - ({c} - 1) / 2D" for c in count_columns
    )
    return counts.join(bin_offsets, ["field", "bin"]).selectExpr(
        "field", "value", f"array({ranks_sql}) AS ranks"
    )


def _pairwise_moments(
    counts: DataFrame, count_columns: Sequence[str], scales: list[float]
) -> dict[tuple[int, int], Row]:
    """For each field pair with rows in common, compute the ``row_count`` and the scaled field's ``mean`` in those rows.

    ``value_spread`` and ``rank_spread`` are the square roots of the sums of squared deviations. For ranks that sum is
    (n^3 - sum(ties^3)) / 12, rearranged here to stay numerically stable when nearly all rows are tied.
    """
    keys = ["field", "partner"]
    unpivoted_df = (
        counts.selectExpr(
            "field",
            "value",
            f"posexplode(array({', '.join(count_columns)})) AS (partner, ties)",
        )
        .filter("ties > 0")
        .withColumn("value", F.col("value") / F.lit(scales)[F.col("field")])
    )
    means = summarize(
        unpivoted_df, keys, row_count="sum(ties)", mean="sum(ties * value) / sum(ties)"
    )
    moments = summarize(
        unpivoted_df.join(F.broadcast(means), keys),
        means.columns,
        value_spread="sqrt(sum(ties * pow(value - mean, 2)))",
        rank_spread="sqrt(sum(double(ties) * (row_count - ties) * (row_count + ties)) / 12)",
    )
    return {(row.field, row.partner): row for row in moments.collect()}
