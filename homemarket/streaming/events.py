"""Stateful streaming jobs that emit events by comparing each listing with its earlier exports.

Each export must arrive atomically, and exports must arrive in chronological order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homemarket.operators.cleaning import with_types
from homemarket.operators.history import latest_rows, deduplicate_per_export
from homemarket.operators.tables import filter_property_type
from homemarket.plans.upserts import UpsertTable
from homemarket.sources.scratch import materialize
from homemarket.sources.snapshots import BatchTable
from homemarket.streaming.job import StreamingJob


def select_residential_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Filter to residential rows, then select and cast the identifier columns and ``columns``."""
    return with_types(
        filter_property_type(df).select(
            "row_id", "listing_key", "exported_at", *columns
        )
    )


class SaleDeduplicationJob(StreamingJob):
    """Emits each closed sale once, when it is first reported. Sales with a null key pass through without deduplication.

    ``dropDuplicates`` would keep an arbitrary row from a key's first batch. An aggregation keeps the earliest row and
    combines duplicates before the shuffle. A key is new if it first appears in the current batch.
    """

    _SCHEMA = """row_id bigint, listing_key bigint, exported_at timestamp_ntz,
        close_date timestamp_ntz, close_price double"""

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self._at("reports"))

    def start(self, sales: DataFrame) -> list[StreamingQuery]:
        sales = select_residential_rows(sales, "close_date", "close_price")
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
        first_reports_df = (
            sales.filter("listing_key IS NOT NULL")
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("listing_key")
            .agg(
                F.expr(
                    "min(struct(exported_at, row_id, close_date, close_price)) AS first"
                ),
                F.expr("min(batch_time) = max(batch_time) AS is_new"),
            )
            .filter("is_new")
            .select("listing_key", "first.*")
        )
        reports_df = sales.filter("listing_key IS NULL").unionByName(first_reports_df)
        return [self._for_each_batch(reports_df, self._table.append, "reports")]

    def reports(self) -> DataFrame:
        return self._table.read(self._SCHEMA)


class PriceChangeAlertJob(StreamingJob):
    """Emits an alert whenever a listing's list price differs from its previous export.

    A state table holds the latest price of each listing and is committed with the batch ID after the alerts are
    written. A retried batch is therefore either skipped or reprocessed from the same state. Each batch reads state
    only for its own listings and upserts only new or changed prices.
    """

    _SCHEMA = """listing_key bigint, exported_at timestamp_ntz, previous_price double, list_price double,
        price_change double, change_no bigint"""

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self._at("alerts"))

    def start(self, listings: DataFrame) -> list[StreamingQuery]:
        priced_df = select_residential_rows(listings, "list_price").filter(
            "list_price > 0"
        )
        return [self._for_each_batch(priced_df, self._compare, "alerts")]

    def _compare(self, listings: DataFrame, batch_id: int) -> None:
        state_table = UpsertTable(self.spark, self._at("prices"), ["listing_key"])
        if state_table.notes.get("batch_id") == batch_id:
            return
        columns = ("listing_key", "exported_at", "list_price", "change_no")
        prices_df = materialize(
            deduplicate_per_export(listings).selectExpr(
                *columns[:3], "0L AS change_no", "true AS is_new"
            )
        )
        if state_table.exists:
            prices_df = prices_df.unionByName(
                state_table.read(prices_df).withColumn("is_new", F.lit(False))
            )
        over_clause = "OVER (PARTITION BY listing_key ORDER BY exported_at)"
        is_change = "(list_price != previous_price) IS TRUE"
        # State rows seed the running sum with each key's previous change count; new rows start at zero.
        updates_df = materialize(
            prices_df.withColumn(
                "previous_price", F.expr(f"lag(list_price) {over_clause}")
            )
            .withColumn(
                "change_no", F.expr(f"sum(change_no + int({is_change})) {over_clause}")
            )
            .filter("is_new AND list_price IS DISTINCT FROM previous_price")
            .drop("is_new")
        )
        alerts_df = updates_df.filter(is_change).selectExpr(
            "*", "list_price - previous_price AS price_change"
        )
        self._table.append(alerts_df, batch_id)
        state_table.upsert(
            latest_rows(updates_df.select(*columns), order=["exported_at"]),
            notes={"batch_id": batch_id},
        )

    def alerts(self) -> DataFrame:
        return self._table.read(self._SCHEMA)
