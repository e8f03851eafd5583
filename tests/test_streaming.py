"""Test streaming jobs across restarts. Full-history results are covered by the query tests."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from homemarket.sources.snapshots import BatchTable, SnapshotTable
from homemarket.streaming.enrichment import OutlierRoutingJob
from homemarket.streaming.events import SaleDeduplicationJob, PriceChangeAlertJob
from homemarket.streaming.job import finish, read_record_stream
from homemarket.streaming.matches import ListingSaleMatchJob, salted_listing_sale_join
from homemarket.streaming.summaries import MarketSummaryJob, SalesPaceJob
from tests.support import make_records, make_records_df, rows, write_table


class LandingDirectory:
    """A streaming source directory for monthly exports, with row IDs that increment across files."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self._folder, self._rows = folder, 0
        self.stream = read_record_stream(spark, str(folder))

    def deliver(self, month: int, *overrides: dict) -> None:
        records = [
            {"row_id": self._rows + n, "exported_at": datetime(2025, month, 28)}
            | fields
            for n, fields in enumerate(overrides, 1)
        ]
        self._rows += len(overrides)
        write_table(
            self._folder / f"{month}.parquet", "mls_sold", make_records(records)
        )


@pytest.fixture
def listings(spark, tmp_path) -> LandingDirectory:
    return LandingDirectory(spark, tmp_path / "listings")


@pytest.fixture
def sales(spark, tmp_path) -> LandingDirectory:
    return LandingDirectory(spark, tmp_path / "sales")


def run_with_failure_after_write(
    table_class: type, method_name: str, start_job
) -> None:
    """Run a job and inject a failure right after a write, before Spark commits the micro-batch."""
    original_write = getattr(table_class, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(table_class, method_name, write_then_fail)
        finish(start_job())


def test_sale_is_emitted_exactly_once_across_restarts(spark, tmp_path, sales):
    job = SaleDeduplicationJob(spark, str(tmp_path / "job"))
    sales.deliver(1, {"listing_key": 1}, {"listing_key": 1}, {"listing_key": None})
    finish(job.start(sales.stream))
    sales.deliver(
        12,
        {"listing_key": 1, "close_price": 1.0},
        {"listing_key": 2},
        {"listing_key": None},
    )
    run_with_failure_after_write(BatchTable, "append", lambda: job.start(sales.stream))
    finish(job.start(sales.stream))
    assert rows(job.reports(), "row_id", "listing_key") == [
        (1, 1),
        (3, None),
        (5, 2),
        (6, None),
    ]


@pytest.mark.parametrize(
    "stop_after", [(BatchTable, "append"), (SnapshotTable, "replace")]
)
def test_price_change_is_emitted_exactly_once_across_restarts(
    spark, tmp_path, listings, stop_after
):
    job = PriceChangeAlertJob(spark, str(tmp_path / "job"))
    listings.deliver(1, {"list_price": 9.0})
    listings.deliver(2, {"list_price": 8.0})
    finish(job.start(listings.stream))
    listings.deliver(3, {"list_price": 0.0})
    listings.deliver(4, {"list_price": 5.0}, {"listing_key": 1, "list_price": 7.0})
    run_with_failure_after_write(*stop_after, lambda: job.start(listings.stream))
    finish(job.start(listings.stream))
    assert rows(job.alerts(), "change_no", "previous_price", "list_price") == [
        (1, 9.0, 8.0),
        (2, 8.0, 7.0),
    ]


def test_only_changed_prices_are_written_to_state(spark, tmp_path, listings):
    job = PriceChangeAlertJob(spark, str(tmp_path / "job"))
    for month, first_listing_price in ((1, 9.0), (2, 8.0)):
        listings.deliver(month, {"list_price": first_listing_price}, *[{}] * 30)
        finish(job.start(listings.stream))
    assert rows(
        SnapshotTable(spark, str(tmp_path / "job/prices")).read([1]),
        "listing_key",
        "list_price",
    ) == [(1, 8.0)]


def test_expired_listings_are_evicted_from_state(spark, tmp_path, listings, sales):
    job = ListingSaleMatchJob(spark, str(tmp_path / "job"))
    state_sizes = []
    for month, listing_keys, sold_key in (
        (1, range(20), 0),
        (9, [50], 1),
        (10, [51], 50),
        (11, [52], 2),
    ):
        listings.deliver(
            month,
            *({"listing_key": key, "mls_status": "Active"} for key in listing_keys),
        )
        sales.deliver(month, {"listing_key": sold_key})
        finish(job.start(listings.stream, sales.stream))
        state_sizes.append(job.remembered.read().count())
    assert rows(job.matches(), "listing_key", "days_waited") == [(0, 0), (50, 30)]
    assert state_sizes[0] == 21 and state_sizes[-1] <= 5


@pytest.mark.parametrize(
    "stop_after", [(BatchTable, "append"), (SnapshotTable, "replace")]
)
def test_each_pair_matches_exactly_once_when_join_key_becomes_skewed(
    spark, tmp_path, listings, sales, as_if_large, stop_after
):
    job = ListingSaleMatchJob(spark, str(tmp_path / "job"))
    active_listing = {"listing_key": -7, "mls_status": "Active"}
    listings.deliver(1, active_listing)
    sales.deliver(3, {"listing_key": -7})
    finish(job.start(listings.stream, sales.stream))
    listings.deliver(2, *[active_listing] * 39)
    sales.deliver(4, *[{"listing_key": -7}] * 4)
    run_with_failure_after_write(
        *stop_after, lambda: job.start(listings.stream, sales.stream)
    )
    finish(job.start(listings.stream, sales.stream))
    assert rows(job.matches(), "listing_row_id", "sold_row_id") == [
        (a, b) for a in range(1, 41) for b in range(1, 6)
    ]


def test_salting_scales_with_pair_count_for_any_number_of_keys(spark, as_if_large):
    """Each key is within the group size limit on both join sides, but has eight times as many pairs as rows per side."""
    records_df = spark.range(120 * 16).selectExpr(
        "id AS row_id",
        "id DIV 16 AS listing_key",
        "IF(id % 2 = 0, 'listing', 'sold') AS side",
    )
    buckets = (
        salted_listing_sale_join(records_df)
        .groupBy("listing_key", "listing_salt", "sold_salt")
        .count()
        .toPandas()
    )
    assert (
        buckets.groupby("listing_key")["count"].sum() == 64
    ).all() and buckets.listing_key.nunique() == 120
    assert (
        buckets.groupby("listing_key").size().min() > 1 and buckets["count"].mean() < 8
    )


def test_market_summary_is_idempotent_on_batch_replay(spark, tmp_path, listings, sales):
    job = MarketSummaryJob(spark, str(tmp_path / "job"))
    sales.deliver(3, {"close_price": 1.0})
    finish(job.start(listings.stream, sales.stream))
    sales.deliver(12, {"close_price": 3.0})
    listings.deliver(12, {"listing_contract_date": "2025-03-01"})
    run_with_failure_after_write(
        SnapshotTable, "replace", lambda: job.start(listings.stream, sales.stream)
    )
    finish(job.start(listings.stream, sales.stream))
    assert rows(
        job.summary(), "new_listings", "closed_sales", "median_close_price"
    ) == [(1, 2, 2.0)]


def test_future_dated_sale_does_not_advance_watermark(spark, tmp_path, sales):
    job = SalesPaceJob(spark, str(tmp_path / "job"))
    sales.deliver(
        3,
        {"close_date": "2025-03-10"},
        {"close_date": "2042-03-10"},
        {"close_date": "TBD"},
    )
    finish(job.start(sales.stream))
    sales.deliver(
        5, {"close_date": "2025-03-09 23:59:59"}, {"close_date": "2025-02-01"}
    )
    run_with_failure_after_write(
        SnapshotTable, "replace", lambda: job.start(sales.stream)
    )
    finish(job.start(sales.stream))
    mondays = [
        date(2025, 2, 10),
        date(2025, 2, 17),
        date(2025, 2, 24),
        date(2025, 3, 3),
        date(2025, 3, 10),
    ]
    assert rows(job.windows(), "window_start", "closed_sales") == list(
        zip(mondays, [1, 2, 2, 2, 1])
    )
    assert rows(job.set_aside(), "row_id") == [(2,), (3,), (5,)]


def test_outlier_routing_writes_each_sale_to_exactly_one_table(spark, tmp_path, sales):
    job = OutlierRoutingJob(spark, str(tmp_path / "job"))
    with pytest.raises(RuntimeError, match="no fences"):
        job.start(sales.stream)
    job.set_fences(
        make_records_df(
            spark, *({"close_price": price} for price in (1.0, 2.0, 3.0, 10.0))
        )
    )
    for month, prices in ((1, [9.25, 9.5]), (2, [0.0, None])):
        sales.deliver(month, *({"close_price": price} for price in prices))
        finish(OutlierRoutingJob(spark, job.path).start(sales.stream))
    assert rows(job.review().selectExpr("row_id", "alerts.reason")) == [
        (2, ["high"]),
        (3, ["invalid"]),
    ]
    assert rows(job.filtered(), "row_id") == [(1,), (4,)]
