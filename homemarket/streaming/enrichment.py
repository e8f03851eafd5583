"""Stateless streaming jobs that process each sale independently."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homemarket.operators.cleaning import clean_records, parse_numbers
from homemarket.operators.features import add_sale_features
from homemarket.operators.outliers import (
    OUTLIER_FIELDS,
    IqrBounds,
    collect_iqr_bounds,
    iqr_bounds,
)
from homemarket.operators.rates import join_monthly_rate
from homemarket.operators.spatial import DistrictGrid
from homemarket.operators.tables import filter_property_type
from homemarket.sources.files import CommitLog, Location
from homemarket.streaming.job import StreamingJob


class SaleEnrichmentJob(StreamingJob):
    """Cleans each residential sale and enriches it with metrics, the monthly mortgage rate and one school district."""

    def start(
        self, sales: DataFrame, monthly_rates: DataFrame, grid: DistrictGrid
    ) -> list[StreamingQuery]:
        features_df = add_sale_features(
            clean_records(filter_property_type(sales)), grid, on_overlap="first"
        )
        return [
            self._append(
                join_monthly_rate(features_df, monthly_rates, "close_date"), "sales"
            )
        ]

    def sales(self) -> DataFrame:
        return self._read("sales")


class OutlierRoutingJob(StreamingJob):
    """Routes each residential sale to ``review`` or ``filtered`` using fixed, precomputed IQR bounds."""

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(Location(self.spark, self._at("fences")))

    def set_fences(self, history_df: DataFrame) -> None:
        """Compute and store IQR bounds from historical sales. They take effect the next time the job starts."""
        all_bounds = collect_iqr_bounds(
            iqr_bounds(parse_numbers(filter_property_type(history_df), OUTLIER_FIELDS))
        )
        self._journal.append({bounds.field: asdict(bounds) for bounds in all_bounds})

    def start(self, sales: DataFrame) -> list[StreamingQuery]:
        bounds_by_field = self._journal.latest()
        if bounds_by_field is None:
            raise RuntimeError(f"no fences have been set at {self.path}")
        checks = F.array(
            *(self._check(IqrBounds(**bounds)) for bounds in bounds_by_field.values())
        )
        checked_df = parse_numbers(
            filter_property_type(sales), OUTLIER_FIELDS
        ).withColumn("alerts", F.filter(checks, lambda check: check.reason.isNotNull()))
        return [
            self._append(checked_df.filter("size(alerts) > 0"), "review"),
            self._append(
                checked_df.filter("size(alerts) = 0").drop("alerts"), "filtered"
            ),
        ]

    @staticmethod
    def _check(bounds: IqrBounds) -> Column:
        value = F.col(bounds.field)
        lower = bounds.literal("lower_fence")
        upper = bounds.literal("upper_fence")
        is_invalid = value <= 0 if bounds.field == "close_price" else F.lit(False)
        return F.struct(
            F.lit(bounds.field).alias("field"),
            value.alias("field_value"),
            lower.alias("lower_fence"),
            upper.alias("upper_fence"),
            F.when(is_invalid, "invalid")
            .when(value < lower, "low")
            .when(value > upper, "high")
            .alias("reason"),
        )

    def review(self) -> DataFrame:
        """Return the sales flagged for review, each with its ``alerts`` array."""
        return self._read("review")

    def filtered(self) -> DataFrame:
        return self._read("filtered")
