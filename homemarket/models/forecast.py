"""Seasonal forecasts of monthly counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import months_from


def seasonal_forecast(
    counts: DataFrame, key: str, history: tuple[str, str], horizon: tuple[str, str]
) -> DataFrame:
    """Compute ``forecast_sales`` per key and horizon month from rows of ``key``, ``month`` and ``sales``.

    ``history`` and ``horizon`` are inclusive ``YYYY-MM`` ranges, and the history must span whole years. The forecast is
    the trailing 12-month market total, multiplied by the calendar month's share of sales and by the key's market
    share. Per-key seasonality is not fitted because small counties have too few sales, and no trend is fitted because
    a few years of data can't distinguish one from a cycle.
    """
    start, end = (f"DATE '{month}-01'" for month in history)
    history_df = counts.filter(f"month BETWEEN {start} AND {end}")
    season_totals = history_df.groupBy(F.expr("month(month) AS season")).agg(
        F.expr("sum(sales) AS sales"),
        F.expr(f"sum(IF(month > add_months({end}, -12), sales, 0)) AS recent"),
    )
    season_rows = season_totals.collect()
    total = sum(row.sales for row in season_rows)
    trailing_total = sum(row.recent for row in season_rows)
    season_shares = {row.season: row.sales / total for row in season_rows}
    market_forecast = F.lit(
        [trailing_total * season_shares.get(season, 0.0) for season in range(1, 13)]
    )
    return (
        history_df.groupBy(key)
        .agg(F.expr(f"try_divide(sum(sales), {total}) AS share"))
        .withColumn("month", F.explode(months_from(*horizon)))
        .select(
            key,
            "month",
            (F.col("share") * F.element_at(market_forecast, F.month("month"))).alias(
                "forecast_sales"
            ),
        )
    )
