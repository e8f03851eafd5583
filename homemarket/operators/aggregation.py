"""Grouped aggregation with exact medians and quantiles that scale to heavily skewed groups."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.functions import Expression, quoted, text_literal
from homemarket.operators.quantiles import interpolate, series_quantiles
from homemarket.operators.sizing import (
    MeasuredTable,
    find_skewed_keys,
    join_lookup,
    checkpoint_and_measure,
    has_small_inputs,
)
from homemarket.sources.metadata import get_referenced_columns
from homemarket.sources.scratch import materialize


@dataclass(frozen=True)
class Quantile:
    """The exact, linearly interpolated quantile of a SQL expression that is finite or null. Nulls are skipped."""

    value: str
    probability: float


def median(value: str) -> Quantile:
    return Quantile(value, 0.5)


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **measures: Expression | Quantile
) -> DataFrame:
    """Group by ``keys`` (empty for a global aggregate) and compute both aggregate expressions and quantiles.

    ``summarize(sales, ["city"], closed_sales="count(*)", median_price=median("close_price"))``

    Spark's exact ``percentile`` collects a whole group in one task. Here only groups of bounded size are sorted that
    way, as part of the main aggregation. Skewed groups are detected first and use :func:`series_quantiles`. Its passes
    read a materialized projection, so ``rows`` itself is scanned at most twice, the first time for its keys only.
    """
    quantiles = {
        name: spec for name, spec in measures.items() if isinstance(spec, Quantile)
    }
    agg_exprs = [
        _aliased(spec, name) for name, spec in measures.items() if name not in quantiles
    ]
    if not quantiles:
        return rows.groupBy(*keys).agg(*agg_exprs)

    values = list(dict.fromkeys(spec.value for spec in quantiles.values()))
    skewed_groups = _find_skewed_groups(rows, keys)
    if skewed_groups is not None:
        required_columns = get_referenced_columns(
            rows.groupBy(*keys).agg(
                *agg_exprs, *(F.expr(f"max({value})") for value in values)
            )
        )
        rows = materialize(
            _flag_skewed_groups(
                rows.select(*map(quoted, required_columns)), keys, skewed_groups
            )
        )
    filter_clause = "" if skewed_groups is None else " FILTER (WHERE NOT _crowded)"
    sorted_arrays = [
        F.expr(
            f"sort_array(collect_list(double({value})){filter_clause}) AS _sorted{index}"
        )
        for index, value in enumerate(values)
    ]
    quantile_exprs = {
        name: _quantile_from_sorted(
            f"_sorted{values.index(spec.value)}", spec.probability
        )
        for name, spec in quantiles.items()
    }
    summary = rows.groupBy(*keys).agg(*agg_exprs, *sorted_arrays)
    if skewed_groups is not None:
        summary = _with_skewed_quantiles(
            summary, rows.filter("_crowded"), keys, quantiles, skewed_groups
        )
        quantile_exprs = {
            name: f"coalesce(_of_crowded.{quoted(name)}, {value})"
            for name, value in quantile_exprs.items()
        }
    return summary.selectExpr(
        *keys,
        *(
            f"{quantile_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in measures
        ),
    )


def _aliased(expression: Expression, name: str) -> Column:
    return (
        F.expr(f"{expression} AS {quoted(name)}")
        if isinstance(expression, str)
        else expression.alias(name)
    )


def _quantile_from_sorted(sorted_values: str, probability: float) -> str:
    position = f"({probability!r}D * (size({sorted_values}) - 1))"
    lower, upper = (
        f"get({sorted_values}, int({round_func}({position})))"
        for round_func in ("floor", "ceil")
    )
    return interpolate(position, lower, upper)


def _with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the keys into a ``_group`` struct for null-safe joins."""
    return rows.withColumn("_group", F.struct(*keys or [F.lit(0)]))


def _find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> MeasuredTable | None:
    """Return the groups that are too large for one task, or None if there are none."""
    if has_small_inputs(rows):
        return None
    skewed_groups = checkpoint_and_measure(
        find_skewed_keys(_with_group_key(rows, keys), ["_group"])
    )
    return skewed_groups if skewed_groups.row_count else None


def _flag_skewed_groups(
    rows: DataFrame, keys: Sequence[str], skewed_groups: MeasuredTable
) -> DataFrame:
    if not keys:
        return rows.withColumn("_crowded", F.lit(True))
    joined_df = join_lookup(_with_group_key(rows, keys), skewed_groups, ["_group"])
    return joined_df.withColumn("_crowded", F.expr("group_rows IS NOT NULL")).drop(
        "_group", "group_rows"
    )


def _with_skewed_quantiles(
    summary: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    skewed_groups: MeasuredTable,
) -> DataFrame:
    """Add the quantiles of skewed groups as the struct ``_of_crowded``.

    The lookup table has one row per skewed group, so its size is known before it is computed.
    """
    quantiles_df = _with_group_key(
        _skewed_group_quantiles(rows, keys, quantiles), keys
    ).select("_group", F.struct(*map(quoted, quantiles)).alias("_of_crowded"))
    if not keys:
        return summary.withColumn(
            "_of_crowded", quantiles_df.select("_of_crowded").scalar()
        )
    estimated_bytes = (
        skewed_groups.byte_count + 8 * len(quantiles) * skewed_groups.row_count
    )
    return _with_group_key(summary, keys).join(
        MeasuredTable(
            quantiles_df, skewed_groups.row_count, estimated_bytes
        ).for_join(),
        "_group",
        "left",
    )


def _skewed_group_quantiles(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    values = list(dict.fromkeys(spec.value for spec in quantiles.values()))
    probabilities = sorted({spec.probability for spec in quantiles.values()})
    values_sql = ", ".join(f"double({value})" for value in values)
    series = (
        rows.selectExpr(*keys, f"posexplode(array({values_sql})) AS (_number, _value)")
        .filter("_value IS NOT NULL")
        .select(F.struct(*keys, "_number").alias("series"), F.expr("_value AS value"))
    )

    def build_pivot_expr(spec: Quantile) -> str:
        quantile = f"quantiles[{probabilities.index(spec.probability)}]"
        return f"max(IF(_number = {values.index(spec.value)}, {quantile}, NULL))"

    return (
        series_quantiles(series, probabilities)
        .select("series.*", "quantiles")
        .groupBy(*keys)
        .agg(
            *(
                _aliased(build_pivot_expr(spec), name)
                for name, spec in quantiles.items()
            )
        )
    )


def summarize_each(
    rows: DataFrame,
    label_column: str,
    measures: Mapping[str, Mapping[str, Expression | Quantile]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute all measures in one aggregation and unpivot to one row per label, such as a column or flag name.

    ``measures`` maps each label to its measures, whose names and types must match across labels. The label is written
    to ``label_column``. If ``measures`` is empty, the result has no rows and no measure columns.
    """
    if not measures:
        return rows.selectExpr(*keys, f"'' AS {label_column}").limit(0)
    measure_names = list(next(iter(measures.values())))
    flat_measures, struct_exprs = {}, []
    for index, (label, label_measures) in enumerate(measures.items()):
        flat_measures |= {
            f"_{index}_{name}": label_measures[name] for name in measure_names
        }
        fields = ", ".join(f"_{index}_{name} AS {name}" for name in measure_names)
        struct_exprs.append(
            f"struct({text_literal(label)} AS {label_column}, {fields})"
        )
    return summarize(rows, keys, **flat_measures).selectExpr(
        *keys, f"inline(array({', '.join(struct_exprs)}))"
    )
