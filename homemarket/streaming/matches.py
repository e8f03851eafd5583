"""Join the listings stream to the sales stream. Each stream must deliver its exports in chronological order."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homemarket.functions import days_between, positive_ratio
from homemarket.operators.aggregation import summarize
from homemarket.operators.sizing import join_lookup, checkpoint_and_measure
from homemarket.schema import LISTING, SOLD
from homemarket.settings import MAX_GROUP_ROWS
from homemarket.sources.scratch import materialize
from homemarket.sources.snapshots import BatchTable, SnapshotTable
from homemarket.streaming.events import select_residential_rows
from homemarket.streaming.job import StreamingJob

_IS_OPEN = "mls_status IN ('Active', 'Pending')"
_EXPORT_DAY = "unix_date(date(exported_at))"


def salted_listing_sale_join(df: DataFrame) -> DataFrame:
    """Join the ``listing`` and ``sold`` rows of ``df``, tagged by ``side``, on ``listing_key`` into pairs of structs.

    Skewed keys are spread over a two-dimensional salt grid sized by their pair count. Each listing is replicated across
    one grid row and each sale across one grid column, so every pair joins exactly once and each bucket stays small.
    """
    limit = MAX_GROUP_ROWS.of(df.sparkSession)
    count_exprs = {side: f"count_if(side = '{side}')" for side in (LISTING, SOLD)}
    salt_counts_df = (
        summarize(df, ["listing_key"], **count_exprs)
        .filter(f"double({LISTING}) * {SOLD} > {limit}")
        .selectExpr(
            "listing_key",
            f"ceil({LISTING} / greatest({math.isqrt(limit)}, {limit} / {SOLD})) AS {LISTING}_salts",
            f"ceil({SOLD} / greatest({math.isqrt(limit)}, {limit} / {LISTING})) AS {SOLD}_salts",
        )
    )
    with_salt_counts_df = join_lookup(
        df, checkpoint_and_measure(salt_counts_df), ["listing_key"]
    )

    def add_salts(side: str, other_side: str) -> DataFrame:
        return with_salt_counts_df.filter(f"side = '{side}'").selectExpr(
            "listing_key",
            f"struct({', '.join(df.columns)}) AS {side}",
            f"pmod(xxhash64(row_id), coalesce({side}_salts, 1)) AS {side}_salt",
            f"explode(sequence(0L, coalesce({other_side}_salts, 1) - 1)) AS {other_side}_salt",
        )

    return add_salts(LISTING, SOLD).join(
        add_salts(SOLD, LISTING).hint("merge"),
        ["listing_key", "listing_salt", "sold_salt"],
    )


@dataclass(frozen=True)
class ListingSaleMatchJob(StreamingJob):
    """Matches each export of an open listing to sales with the same key exported within ``within_days``.

    Spark's stream-stream join permanently assigns each key to one task, and any key could be a placeholder with
    millions of pairs. To handle this skew, rows that can still match are kept in a state table and each batch is salted
    independently. State is committed with the batch ID after the matches are written, so retries are idempotent.
    """

    within_days: int = 180

    _SCHEMA = """listing_row_id bigint, sold_row_id bigint, listing_key bigint, days_waited bigint,
        close_to_asked_ratio double"""

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self._at("matches"))

    @property
    def remembered(self) -> SnapshotTable:
        """The state table of rows that can still match, partitioned by side, export day and batch ID."""
        return SnapshotTable(self.spark, self._at("remembered"))

    def start(self, listings: DataFrame, sales: DataFrame) -> list[StreamingQuery]:
        open_df = select_residential_rows(
            listings.filter(_IS_OPEN), "list_price"
        ).withColumn("side", F.lit(LISTING))
        sold_df = select_residential_rows(sales, "close_price").withColumn(
            "side", F.lit(SOLD)
        )
        combined_df = open_df.withColumnRenamed("list_price", "price").union(sold_df)
        return [
            self._for_each_batch(
                combined_df.filter("listing_key IS NOT NULL"), self._match, "matches"
            )
        ]

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.remembered
        if state_table.notes.get("batch_id") == batch_id:
            return
        batch_df = materialize(batch_df)
        candidates_df = batch_df.withColumn("is_new", F.lit(True))
        if state_table.exists:
            state_df = join_lookup(
                state_table.read(),
                batch_df.select("listing_key").distinct(),
                ["listing_key"],
                "semi",
            )
            candidates_df = candidates_df.unionByName(
                materialize(state_df).withColumn("is_new", F.lit(False))
            )
        time_range = f"listing.exported_at AND listing.exported_at + INTERVAL {self.within_days} DAYS"
        matches_df = (
            salted_listing_sale_join(candidates_df)
            .filter(
                f"(listing.is_new OR sold.is_new) AND sold.exported_at BETWEEN {time_range}"
            )
            .select(
                F.expr("listing.row_id AS listing_row_id"),
                F.expr("sold.row_id AS sold_row_id"),
                "listing_key",
                days_between("listing.exported_at", "sold.exported_at").alias(
                    "days_waited"
                ),
                positive_ratio(
                    "IF(sold.price > 0, sold.price, NULL)", "listing.price"
                ).alias("close_to_asked_ratio"),
            )
        )
        self._table.append(matches_df, batch_id)
        self._remember(state_table, batch_df, batch_id)

    def _remember(
        self, state_table: SnapshotTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Add the batch to the state table and evict exports too old to match future rows from the other stream."""
        batch_max_days = summarize(
            batch_df, ["side"], day=f"max({_EXPORT_DAY})"
        ).collect()
        latest = state_table.notes.get("latest", {}) | dict(batch_max_days)
        cutoff_days = {
            LISTING: latest.get(SOLD, -math.inf) - self.within_days,
            SOLD: latest.get(LISTING, -math.inf),
        }
        partitions = {name: name.split("_") for name in state_table.folders}
        expired = [
            name
            for name, (side, day, _) in partitions.items()
            if int(day) < cutoff_days[side]
        ]
        partition_expr = f"concat_ws('_', side, {_EXPORT_DAY}, {batch_id})"
        state_table.replace(
            batch_df,
            partition_expr,
            replaced=expired,
            notes={"batch_id": batch_id, "latest": latest},
        )

    def matches(self) -> DataFrame:
        return self._table.read(self._SCHEMA)
