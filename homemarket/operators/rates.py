"""Mortgage rate enrichment from a weekly series of ``observation_date`` and ``rate_30yr_fixed``.

The rate tables are broadcast. They are filtered to the years that are valid for a record's date, which limits them
to at most 7,008 months or 213,301 days.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.functions import (
    Expression,
    as_column,
    finite,
    month_key,
    round_half_even,
)
from homemarket.functions.parsing import FIRST_YEAR, LAST_YEAR
from homemarket.operators.aggregation import summarize
from homemarket.operators.cleaning import as_timestamp
from homemarket.operators.tables import union_with_label
from homemarket.schema import require_columns


def _get_valid_observations(weekly_rates: DataFrame) -> DataFrame:
    rates = weekly_rates.select(
        "observation_date", finite("rate_30yr_fixed").alias("rate")
    )
    return rates.filter("observation_date IS NOT NULL AND rate IS NOT NULL")


def _broadcast_by_date(rates: DataFrame, unique_date_column: str) -> DataFrame:
    return F.broadcast(
        rates.filter(f"year({unique_date_column}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}")
    )


def resample_monthly(weekly_rates: DataFrame) -> DataFrame:
    """Return the unweighted mean rate for each month with observations, rounded to four decimals."""
    return summarize(
        _get_valid_observations(weekly_rates).withColumn(
            "year_month", month_key("observation_date")
        ),
        ["year_month"],
        week_count="count(*)",
        rate_30yr_fixed=round_half_even("avg(rate)", 4),
    )


def join_monthly_rate(
    table: DataFrame, monthly_rates: DataFrame, date_column: str
) -> DataFrame:
    """Add ``year_month`` and that month's ``rate_30yr_fixed``. Missing rates are not forward-filled."""
    require_columns(table, [date_column], "the rate join")
    month = month_key(as_timestamp(date_column, dict(table.dtypes)[date_column]))
    rates = _broadcast_by_date(
        monthly_rates.select("year_month", "rate_30yr_fixed"), "year_month"
    )
    with_month = table.drop("rate_30yr_fixed").withColumn("year_month", month)
    return with_month.join(rates, "year_month", "left").select(
        with_month["*"], "rate_30yr_fixed"
    )


def month_range(enriched: DataFrame, **extra_measures: Expression) -> DataFrame:
    """Return one row with the earliest and latest ``year_month``, plus any extra aggregates from the same scan."""
    return summarize(
        enriched,
        [],
        first_month="min(year_month)",
        last_month="max(year_month)",
        **extra_measures,
    )


def rate_coverage(enriched: Mapping[str, DataFrame]) -> DataFrame:
    """Report each dataset's month range and null rate count. ``passed`` is true only if no dataset has null rates."""
    count_exprs = {
        "row_count": "count(*)",
        "null_rates": "count_if(rate_30yr_fixed IS NULL)",
        "undated_rows": "count_if(year_month IS NULL)",
    }
    return (
        union_with_label(
            {
                dataset: month_range(table, **count_exprs)
                for dataset, table in enriched.items()
            }
        )
        .selectExpr(
            "collect_list(struct(*)) AS datasets", "every(null_rates = 0) AS passed"
        )
        .selectExpr("inline(datasets)", "passed")
        .select(
            "dataset",
            "row_count",
            "first_month",
            "last_month",
            "null_rates",
            "undated_rows",
            "passed",
        )
    )


def daily_rates(weekly_rates: DataFrame, valid_days: int = 14) -> DataFrame:
    """Return the effective rate for each ``day``, forward-filling the latest observation for up to ``valid_days``.

    Expanding to one row per day turns an as-of join into an equi-join.
    """
    return (
        _get_valid_observations(weekly_rates)
        .withColumn(
            "day",
            F.expr(
                f"explode(sequence(observation_date, date_add(observation_date, {valid_days})))"
            ),
        )
        .groupBy("day")
        .agg(
            F.expr("max_by(rate, observation_date) AS rate"),
            F.expr("max(observation_date) AS observation_date"),
        )
    )


def join_rate_in_force(
    table: DataFrame, daily: DataFrame, date_column: str, name: str
) -> DataFrame:
    """Add the rate in effect on ``date_column`` as ``name``, and its observation date as ``{name}_date``."""
    rates = _broadcast_by_date(daily, "day").selectExpr(
        "day AS _day", f"rate AS {name}", f"observation_date AS {name}_date"
    )
    return (
        table.withColumn("_day", F.to_date(date_column))
        .join(rates, "_day", "left")
        .drop("_day")
    )


def monthly_payment(
    price: Expression,
    annual_rate_pct: Expression,
    loan_to_value: float = 0.8,
    months: int = 360,
) -> Column:
    """Compute the amortized monthly payment on a fixed-rate loan of ``price * loan_to_value``."""
    principal = as_column(price) * loan_to_value
    rate = as_column(annual_rate_pct) / 1200
    return F.when(rate == 0, principal / months).otherwise(
        F.try_divide(principal * rate, 1 - F.pow(rate + 1, -months))
    )
