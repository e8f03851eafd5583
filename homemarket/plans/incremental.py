"""Incrementally updated tables. Every batch update is idempotent and safe to retry after an interruption."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.operators.aggregation import median, summarize
from homemarket.operators.history import latest_rows
from homemarket.operators.market import SUMMARY_KEYS, round_for_display
from homemarket.operators.sizing import join_lookup, checkpoint_and_measure
from homemarket.operators.tables import (
    filter_property_type,
    select_or_null,
    union_with_label,
    union_by_name,
)
from homemarket.plans.upserts import UpsertTable
from homemarket.schema import DATASETS
from homemarket.session import run_concurrently
from homemarket.sources.exports import (
    ExportFile,
    ExportFolder,
    month_of_file,
    standing_files,
)
from homemarket.sources.scratch import checkpoint, materialize, temporary_scratch
from homemarket.sources.snapshots import BatchTable, SnapshotTable

log = logging.getLogger(__name__)


class ExportStore:
    """The combined residential datasets, partitioned by month, with metadata tracking each month's source file."""

    def __init__(self, folder: ExportFolder, path: str):
        self._folder = folder
        self._path = path

    def table(self, dataset: str) -> SnapshotTable:
        return SnapshotTable(self._folder.spark, f"{self._path}/{dataset}")

    def update(self, months: Iterable[str]) -> list[str]:
        """Load the months whose source file is new, replaced or modified, and return the loaded file names."""
        return self._load(self._folder.choose(months))

    def accept(self, file_names: Iterable[str]) -> list[str]:
        """Load newly arrived files, skipping unrecognized files and originals whose replacement is already loaded."""
        file_names = set(file_names)
        loaded_names = [
            name
            for dataset in DATASETS
            for key, name in self.table(dataset).notes.items()
            if key.isdigit()
        ]
        active_files = standing_files(
            self._folder.recognize([*loaded_names, *file_names])
        )
        return self._load([file for file in active_files if file.name in file_names])

    def _load(self, files: list[ExportFile]) -> list[str]:
        def load_changed_files(dataset: str) -> list[str]:
            table = self.table(dataset)
            dataset_files = [file for file in files if file.dataset == dataset]
            stored_versions = table.notes.get("versions", {})
            current_versions = {
                file.month: f"{file.name}, {(self._folder.location / file.name).version()}"
                for file in dataset_files
            }
            changed_files = [
                file
                for file in dataset_files
                if stored_versions.get(file.month) != current_versions[file.month]
            ]
            if changed_files:
                column_mapping = self._folder.column_names(
                    changed_files, settled=table.notes.get("columns")
                )
                records = self._folder.scan(changed_files, column_mapping)
                # As in a full load, a file without a property_type column contributes no residential records.
                columns = dict.fromkeys([*records.columns, "property_type"])
                records = filter_property_type(select_or_null(records, columns))
                source_by_month = {file.month: file.name for file in changed_files}
                metadata = source_by_month | {
                    "versions": stored_versions | current_versions,
                    "columns": column_mapping,
                }
                table.replace(
                    records, month_of_file(), replaced=source_by_month, notes=metadata
                )
            return [file.name for file in changed_files]

        loaded_by_dataset = run_concurrently(
            self._folder.spark,
            {dataset: partial(load_changed_files, dataset) for dataset in DATASETS},
        )
        log.info("Loaded into %s: %s", self._path, loaded_by_dataset)
        return [
            name for file_names in loaded_by_dataset.values() for name in file_names
        ]

    def read(self) -> DataFrame:
        """Read all stored records, with ``dataset``, ``file_name`` and the merged schema of every month ever loaded."""
        tables = {dataset: self.table(dataset) for dataset in DATASETS}
        return union_with_label(
            {
                dataset: table.read() if table.exists else self._folder.scan([])
                for dataset, table in tables.items()
            }
        )


class CurrentListings:
    """The latest exported record for each listing key, with its ``first_exported_at`` timestamp.

    A merge keeps the latest record per key regardless of its batch, so batches may arrive out of order. The table is
    partitioned by export quarter. Listings stop changing once finalized, so a merge rewrites an old partition only if
    the batch contains a record for a listing in it.
    """

    _QUARTER = "year(date(exported_at)) * 10 + quarter(date(exported_at))"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = SnapshotTable(spark, f"{path}/current")
        self.unkeyed = BatchTable(spark, f"{path}/unkeyed")

    def merge(self, records: DataFrame, batch_id: str) -> None:
        """Upsert records by listing key. Rows with a null key are appended to ``unkeyed`` under ``batch_id``.

        The input is read twice: once to project its keys, export times and null-key rows, and once for the merge.
        """
        has_key = "listing_key IS NOT NULL"
        key_projection = records.selectExpr(
            "listing_key", "exported_at", f"IF({has_key}, NULL, struct(*)) AS unkeyed"
        )
        # The initial load has no keys to look up, so it uses the projection only once and needs no checkpoint.
        if self._table.exists:
            key_projection = checkpoint(key_projection)
        run_concurrently(
            self._spark,
            {
                "keyed": lambda: self._upsert(
                    records.filter(has_key),
                    key_projection.filter(has_key).drop("unkeyed"),
                ),
                "unkeyed": lambda: self.unkeyed.append(
                    key_projection.filter("listing_key IS NULL").select("unkeyed.*"),
                    batch_id,
                ),
            },
        )

    def _upsert(self, records: DataFrame, key_projection: DataFrame) -> None:
        incoming_df = records.withColumn("first_exported_at", F.col("exported_at"))
        if not self._table.exists:
            self._table.replace(self._latest(incoming_df), self._QUARTER)
            return
        incoming_keys = checkpoint_and_measure(
            key_projection.select("listing_key").distinct()
        ).for_join()
        affected_df = union_by_name(
            [
                key_projection,
                self._table.read().join(incoming_keys, "listing_key", "semi"),
            ]
        )
        affected_quarters = [
            quarter
            for (quarter,) in affected_df.selectExpr(self._QUARTER).distinct().collect()
        ]
        existing_df = self._table.read(affected_quarters)
        matched_df, unchanged_df = (
            existing_df.join(incoming_keys, "listing_key", how)
            for how in ("semi", "anti")
        )
        merged_df = union_by_name(
            [self._latest(union_by_name([incoming_df, matched_df])), unchanged_df]
        )
        self._table.replace(merged_df, self._QUARTER, replaced=affected_quarters)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return latest_rows(df, first_exported_at="min(first_exported_at)")

    def read(self) -> DataFrame:
        return self._table.read()


class MarketSummaryStore:
    """The dashboard summary, updated incrementally from batches of market events for any month.

    Counts and sums are additive, so each group stores running totals and only affected groups are written. Medians are
    not additive, so the prices are also stored and used to recompute the median of each group that gets a new price.
    """

    _TOTALS = {
        "new_listings": "count_if(is_listing)",
        "closed_sales": "count(close_price)",
        "days_sum": "sum(days_on_market)",
        "days_count": "count(days_on_market)",
        "ratio_sum": "sum(close_to_original_list_ratio)",
        "ratio_count": "count(close_to_original_list_ratio)",
    }

    def __init__(self, spark: SparkSession, path: str):
        self._prices = BatchTable(spark, f"{path}/prices")
        self._groups = UpsertTable(spark, f"{path}/summary", SUMMARY_KEYS)

    @property
    def batches(self) -> list[str]:
        return self._groups.notes.get("batches", [])

    @temporary_scratch()
    def merge(self, events: DataFrame, batch_id: str) -> None:
        """Merge the output of ``market_events`` into the summary. No-op if ``batch_id`` has already been merged."""
        processed_batches = self.batches
        if batch_id in processed_batches:
            log.info("The batch %s is already in the summary", batch_id)
            return
        events = materialize(events)
        batch_numbers = dict.fromkeys(
            ("first_batch_no", "last_batch_no"), str(len(processed_batches))
        )
        partial_aggregates = [
            summarize(
                events,
                SUMMARY_KEYS,
                **self._TOTALS,
                **batch_numbers,
                median_close_price="double(NULL)",
            ),
            self._new_medians(events, batch_id, processed_batches),
            *([self._groups.read(events)] if processed_batches else []),
        ]
        merged_df = summarize(
            union_by_name(partial_aggregates),
            SUMMARY_KEYS,
            **{column: f"sum({column})" for column in self._TOTALS},
            median_close_price="coalesce(max(new_median), max(median_close_price))",
            first_batch_no="min(first_batch_no)",
            last_batch_no="max(last_batch_no)",
        )
        self._groups.upsert(
            merged_df, notes={"batches": [*processed_batches, batch_id]}
        )

    def _new_medians(
        self, events: DataFrame, batch_id: str, processed_batches: list[str]
    ) -> DataFrame:
        """Append the batch's prices and recompute the median for each affected group.

        Prices are sorted by month on write so that later merges can skip the data for unaffected months.
        """
        prices = events.filter("close_price IS NOT NULL").select(
            *SUMMARY_KEYS, "close_price"
        )
        prices = self._prices.append(prices.sortWithinPartitions("yr_mo"), batch_id)
        if processed_batches:
            affected_months = [
                month for (month,) in prices.select("yr_mo").distinct().collect()
            ]
            price_history = self._prices.read(prices.schema, processed_batches).filter(
                F.col("yr_mo").isin(affected_months)
            )
            affected_groups = prices.select(*SUMMARY_KEYS).distinct()
            prices = prices.unionByName(
                join_lookup(price_history, affected_groups, SUMMARY_KEYS, "semi")
            )
        return summarize(prices, SUMMARY_KEYS, new_median=median("close_price"))

    def read(self) -> DataFrame:
        """Read the summary. ``refresh_action`` indicates whether the last batch inserted, updated or kept each row."""
        latest_batch_no = len(self.batches) - 1
        action_expr = f"CASE {latest_batch_no} WHEN first_batch_no THEN 'inserted' WHEN last_batch_no THEN 'updated' ELSE 'kept' END"
        summary = self._groups.read().selectExpr(
            *(*SUMMARY_KEYS, "new_listings", "median_close_price", "closed_sales"),
            "try_divide(days_sum, days_count) AS avg_days_on_market",
            "try_divide(ratio_sum, ratio_count) AS avg_close_to_original_list_ratio",
            f"{action_expr} AS refresh_action",
        )
        return round_for_display(summary)
