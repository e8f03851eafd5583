"""Outlier detection, mostly by Tukey's rule: values more than a multiple of the IQR outside the quartiles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.functions import any_of, is_true, quoted
from homemarket.operators.aggregation import Quantile, median, summarize, summarize_each
from homemarket.operators.sampling import sketch_quantiles
from homemarket.operators.sizing import join_lookup
from homemarket.operators.tables import drop_null_rows
from homemarket.schema import require_columns

OUTLIER_FIELDS = ("close_price", "living_area", "days_on_market")
IQR_MULTIPLIER = 1.5
ANY_OUTLIER_FLAG = "flag_any_outlier"


@dataclass(frozen=True)
class IqrBounds:
    """One row of :func:`iqr_bounds`. For an all-null field, the bounds are None and no rows are flagged."""

    field: str
    value_count: int
    q1: float | None
    q3: float | None
    iqr: float | None
    lower_fence: float | None
    upper_fence: float | None

    @property
    def flag(self) -> str:
        return f"flag_outlier_{self.field}"

    def literal(self, name: str) -> Column:
        return F.lit(getattr(self, name)).cast(
            "long" if name == "value_count" else "double"
        )


def _with_iqr_bounds(quartiles: DataFrame, multiple: float) -> DataFrame:
    return quartiles.selectExpr(
        "*",
        "q3 - q1 AS iqr",
        f"q1 - {multiple}D * (q3 - q1) AS lower_fence",
        f"q3 + {multiple}D * (q3 - q1) AS upper_fence",
    )


def iqr_bounds(
    df: DataFrame,
    fields: Sequence[str] = OUTLIER_FIELDS,
    multiple: float = IQR_MULTIPLIER,
    keys: Sequence[str] = (),
    accuracy: int | None = None,
) -> DataFrame:
    """Compute the quartiles and Tukey fences of each field, globally or per group of ``keys``.

    Quartiles are exact by default. With ``accuracy``, they are approximated in one pass with a relative rank error of
    about ``1 / accuracy``.
    """
    require_columns(df, fields, "outlier detection")
    if accuracy:
        approx_quantiles = sketch_quantiles(df, fields, (0.25, 0.75), accuracy, keys)
        quartiles = approx_quantiles.selectExpr(
            "* EXCEPT (estimates)", "estimates[0] AS q1", "estimates[1] AS q3"
        )
    else:
        measures = {
            field: {
                "value_count": f"count({field})",
                "q1": Quantile(field, 0.25),
                "q3": Quantile(field, 0.75),
            }
            for field in fields
        }
        quartiles = summarize_each(df, "field", measures, keys)
    return _with_iqr_bounds(quartiles, multiple)


def collect_iqr_bounds(bounds: DataFrame) -> list[IqrBounds]:
    """Collect ungrouped :func:`iqr_bounds`, one row per field, so that all downstream steps use identical bounds."""
    return [IqrBounds(**row.asDict()) for row in bounds.collect()]


def flag_iqr_outliers(df: DataFrame, field_bounds: Sequence[IqrBounds]) -> DataFrame:
    """Add ``flag_outlier_{field}``, true for values strictly outside the bounds and false for nulls."""
    return df.withColumns(
        {
            b.flag: is_true(
                ~F.col(b.field).between(
                    b.literal("lower_fence"), b.literal("upper_fence")
                )
            )
            for b in field_bounds
        }
    )


def flag_any_outlier(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Flag non-positive close prices, and add a combined flag that is true if that flag or any of ``flags`` is set."""
    return df.withColumn(
        "flag_invalid_close_price", is_true("close_price <= 0")
    ).withColumn(ANY_OUTLIER_FLAG, any_of(["flag_invalid_close_price", *flags]))


def flag_outliers(df: DataFrame, field_bounds: Sequence[IqrBounds]) -> DataFrame:
    return flag_any_outlier(
        flag_iqr_outliers(df, field_bounds), [b.flag for b in field_bounds]
    )


def outlier_report(flagged: DataFrame, field_bounds: Sequence[IqrBounds]) -> DataFrame:
    """Report each field's IQR bounds and outlier count, along with the count of rows that pass every rule."""
    stat_names = ("value_count", "q1", "q3", "iqr", "lower_fence", "upper_fence")
    measures = {
        b.field: {name: b.literal(name) for name in stat_names}
        | {
            "flagged_rows": f"count_if({b.flag})",
            "kept_rows": f"count_if(NOT {ANY_OUTLIER_FLAG})",
        }
        for b in field_bounds
    }
    return summarize_each(flagged, "field", measures)


def summarize_filter_impact(
    flagged: DataFrame,
    flag: str = ANY_OUTLIER_FLAG,
    fields: Sequence[str] = OUTLIER_FIELDS,
) -> DataFrame:
    """Compute row counts and exact medians per field, before and after removing the flagged rows."""
    counts = {
        "rows_before": "count(*)",
        "rows_after": f"count_if(NOT {flag})",
        "rows_removed": f"count_if({flag})",
        "pct_removed": f"try_divide(100D * count_if({flag}), count(*))",
    }
    measures = {
        field: counts
        | {
            "median_before": median(field),
            "median_after": median(f"IF({flag}, NULL, {field})"),
        }
        for field in fields
    }
    return summarize_each(flagged, "field", measures)


def find_group_outliers(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    multiple: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return each input row once per metric that is outside the IQR bounds of its group.

    Adds ``metric``, ``metric_value``, ``lower_fence`` and ``upper_fence``. Rows with a null key are excluded.
    """
    keyed = drop_null_rows(df, keys)
    bound_aggregates = {
        f"_{metric}_{bound}": f"max(IF(field = '{metric}', {bound}, NULL))"
        for metric in metrics
        for bound in ("lower_fence", "upper_fence")
    }
    group_bounds = summarize(
        iqr_bounds(keyed, metrics, multiple, keys), keys, **bound_aggregates
    )
    metric_structs = ", ".join(
        f"struct('{metric}' AS metric, {metric} AS metric_value,"
        f" _{metric}_lower_fence AS lower_fence, _{metric}_upper_fence AS upper_fence)"
        for metric in metrics
    )
    return (
        join_lookup(keyed, group_bounds, keys, "inner")
        .selectExpr("*", f"inline(array({metric_structs}))")
        .filter("metric_value NOT BETWEEN lower_fence AND upper_fence")
        .drop(*bound_aggregates)
    )


def find_magnitude_errors(
    df: DataFrame, price_columns: tuple[str, str, str], tolerance: float = 0.1
) -> DataFrame:
    """Return rows in which one of three positive prices differs from the other two by a power of ten.

    Adds that ``field``, its ``entered_value`` and the ``likely_value``. Prices match if their base-10 logarithms differ
    by at most ``tolerance``; the default allows a price difference of about 25%.
    """
    price_structs = ", ".join(
        f"struct({column} AS value, '{column}' AS field)" for column in price_columns
    )
    return (
        df.filter(" AND ".join(f"{column} > 0" for column in price_columns))
        .withColumn("_prices", F.expr(f"sort_array(array({price_structs}))"))
        .selectExpr(
            "*",
            "stack(2, _prices[0], _prices[2], _prices[2], _prices[0]) AS (_suspect, _witness)",
        )
        .withColumn("_digits", F.expr("log10(_suspect.value / _prices[1].value)"))
        .filter(f"abs(log10(_witness.value / _prices[1].value)) <= {tolerance}")
        .filter(f"rint(_digits) != 0 AND abs(_digits - rint(_digits)) <= {tolerance}")
        .selectExpr(
            *map(quoted, df.columns),
            "_suspect.field",
            "_suspect.value AS entered_value",
            "_suspect.value / pow(10, rint(_digits)) AS likely_value",
        )
    )
