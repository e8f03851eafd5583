"""Streaming jobs that incrementally maintain aggregate tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homemarket.functions import as_instant, is_true
from homemarket.operators.cleaning import with_types
from homemarket.operators.market import market_events
from homemarket.operators.quality import flag_invalid_values
from homemarket.operators.tables import filter_property_type
from homemarket.plans.incremental import MarketSummaryStore
from homemarket.sources.scratch import materialize
from homemarket.sources.snapshots import SnapshotTable
from homemarket.streaming.job import StreamingJob


class MarketSummaryJob(StreamingJob):
    """Merges each batch of listings and sales into the dashboard summary, including all late-arriving rows."""

    @property
    def _store(self) -> MarketSummaryStore:
        return MarketSummaryStore(self.spark, self._at("store"))

    def start(self, listings: DataFrame, sales: DataFrame) -> list[StreamingQuery]:
        sales = flag_invalid_values(with_types(filter_property_type(sales)))
        events_df = market_events(filter_property_type(listings), sales)
        return [
            self._for_each_batch(
                events_df,
                lambda df, batch_id: self._store.merge(df, str(batch_id)),
                "summary",
            )
        ]

    def summary(self) -> DataFrame:
        return self._store.read().drop("refresh_action")


@dataclass(frozen=True)
class SalesPaceJob(StreamingJob):
    """Aggregates sales count and volume per county over four-week sliding windows that start every Monday.

    Sales with no close date, a close date after their export, or a reporting delay over ``timely_days`` are quarantined
    before watermarking. Otherwise a year mistyped as 2042 would advance the watermark and drop all subsequent sales.
    """

    timely_days: int = 90

    _KEYS = ("county_or_parish", "window_start")

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self._at("windows"))

    def start(self, sales: DataFrame) -> list[StreamingQuery]:
        sales = with_types(filter_property_type(sales)).filter(
            "county_or_parish IS NOT NULL AND close_price > 0"
        )
        is_on_time = is_true(
            f"exported_at BETWEEN close_date AND close_date + INTERVAL {self.timely_days} DAYS"
        )
        # Windows align to the Unix epoch (1970-01-01, a Thursday), so offset them by four days to start on Monday.
        windows_df = (
            sales.filter(is_on_time)
            .withColumn("closed_at", as_instant("close_date"))
            .withWatermark("closed_at", f"{self.timely_days} days")
            .groupBy(
                "county_or_parish", F.window("closed_at", "28 days", "7 days", "4 days")
            )
            .agg(
                F.expr("count(*) AS closed_sales"), F.expr("sum(close_price) AS volume")
            )
            .selectExpr(
                "county_or_parish",
                "date_from_unix_date(int(unix_seconds(window.start) div 86400)) AS window_start",
                "closed_sales",
                "volume",
            )
        )
        return [
            self._for_each_batch(windows_df, self._upsert, "windows"),
            self._append(sales.filter(~is_on_time), "set_aside"),
        ]

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated windows. This is idempotent because each row holds its window's full totals."""
        table, updates_df = self._table, materialize(updates_df)
        years = [
            year
            for (year,) in updates_df.selectExpr("year(window_start)")
            .distinct()
            .collect()
        ]
        if table.exists:
            updates_df = (
                table.read(years)
                .join(updates_df, list(self._KEYS), "anti")
                .unionByName(updates_df)
            )
        table.replace(
            updates_df.hint("rebalance"), "year(window_start)", replaced=years
        )

    def windows(self) -> DataFrame:
        return self._table.read()

    def set_aside(self) -> DataFrame:
        return self._read("set_aside")
