"""Tests for idempotency and failure recovery of incremental table updates. All file contents are synthetic."""

from contextlib import contextmanager
from datetime import datetime

import pytest

from homemarket.operators.market import market_events
from homemarket.plans.incremental import CurrentListings, MarketSummaryStore
from homemarket.plans.upserts import UpsertTable
from homemarket.sources.files import CommitLog
from homemarket.sources.snapshots import BatchTable, SnapshotTable
from tests.support import with_read_counter, make_records_df, rows

MONTHS = ["202401", "202402", "202403"]


@contextmanager
def stopping_before_commit():
    """Simulate a failure after the data is written but before the commit log entry is appended."""

    def fail_append(commit_log, entry):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(CommitLog, "append", fail_append)
        yield


def test_late_arriving_row_does_not_overwrite_newer_row(spark, tmp_path):
    older_ts = datetime(2024, 1, 31)
    newer_ts = datetime(2025, 1, 31)
    records_df = make_records_df(
        spark,
        {"listing_key": 1, "exported_at": newer_ts, "city": None},
        {"listing_key": 2, "exported_at": newer_ts},
        {"listing_key": 1, "exported_at": older_ts},
        {"listing_key": None, "exported_at": older_ts},
    )

    def open_table() -> CurrentListings:
        return CurrentListings(spark, str(tmp_path))

    open_table().merge(records_df.filter("row_id <= 2"), "newer")
    with stopping_before_commit():
        open_table().merge(records_df.filter("row_id > 2"), "older")
    for _ in range(2):
        open_table().merge(records_df.filter("row_id > 2"), "older")
        assert rows(open_table().read(), "row_id", "city", "first_exported_at") == [
            (1, None, older_ts),
            (2, "Alder", newer_ts),
        ]
        assert rows(open_table().unkeyed.read("row_id bigint")) == [(4,)]


def test_merge_rewrites_only_affected_quarter_partitions(spark, tmp_path):
    table = CurrentListings(spark, str(tmp_path))
    table.merge(
        make_records_df(
            spark, *({"exported_at": datetime(2024, month, 28)} for month in (1, 4))
        ),
        "old",
    )
    table.merge(
        make_records_df(spark, {"row_id": 3, "exported_at": datetime(2025, 1, 28)}),
        "new",
    )
    assert rows(table.read(), "listing_key", "row_id") == [(1, 3), (2, 2)]
    assert sorted(path.name for path in tmp_path.glob("current/data/*/part=*")) == [
        "part=20241",
        "part=20242",
        "part=20251",
    ]


def test_merge_scans_input_batch_twice(spark, tmp_path):
    table = CurrentListings(spark, str(tmp_path))
    for batch_name in ("first", "second"):
        records_df, rows_read = with_read_counter(
            make_records_df(spark, {}, {}, {"listing_key": None})
        )
        table.merge(records_df, batch_name)
        assert rows_read.value == 2 * 3


def test_merge_deduplicates_keyed_rows_and_keeps_all_null_key_rows(spark, tmp_path):
    keyed = {"row_id": 1, "listing_key": 1}
    unkeyed = {"row_id": 2, "listing_key": None}
    records_df = make_records_df(
        spark,
        keyed,
        keyed,
        unkeyed,
        unkeyed,
        unkeyed | {"city": None, "exported_at": None},
    )
    records_df = records_df.selectExpr("*", "city AS `City.1`")
    unkeyed_df = records_df.filter("listing_key IS NULL")
    table = CurrentListings(spark, str(tmp_path))
    for batch_name, batch_df in {
        "first": records_df,
        "empty": records_df.limit(0),
        "unkeyed": unkeyed_df,
        "again": records_df,
    }.items():
        table.merge(batch_df, batch_name)
        assert rows(table.read(), "listing_key", "row_id", "City.1") == [
            (1, 1, "Alder")
        ]
        assert rows(table.unkeyed.read(records_df.schema, [batch_name])) == (
            [] if batch_name == "empty" else rows(unkeyed_df)
        )


def test_summary_refresh_recomputes_affected_groups_exactly_once(spark, tmp_path):
    def make_events(*sales: dict):
        return market_events(make_records_df(spark), make_records_df(spark, *sales))

    def open_store() -> MarketSummaryStore:
        return MarketSummaryStore(spark, str(tmp_path))

    open_store().merge(
        make_events(
            {"close_price": 1.0},
            {"close_price": 2.0},
            {"city": "Birch"},
            {"close_date": "2004-03-05"},
        ),
        "a",
    )
    late_events_df = make_events({"close_price": 9.0}, {"close_date": "TBD"})
    with stopping_before_commit():
        open_store().merge(late_events_df, "b")
    for _ in range(2):
        open_store().merge(late_events_df, "b")
        assert rows(
            open_store().read(),
            "city",
            "yr_mo",
            "closed_sales",
            "median_close_price",
            "refresh_action",
        ) == [
            ("Alder", "2004-03", 1, 500_000.0, "kept"),
            ("Alder", "2025-03", 3, 2.0, "updated"),
            ("Alder", "NaT", 1, 500_000.0, "inserted"),
            ("Birch", "2025-03", 1, 500_000.0, "kept"),
        ]
    assert {
        spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("summary/data/*/part=1")
    } == {2}


def test_upsert_table_compacts_at_layer_limit(spark, tmp_path):
    for version in range(5):
        table = UpsertTable(spark, str(tmp_path), ["id"], most_layers=3)
        table.upsert(
            spark.range(version, version + 2).selectExpr("id", f"{version} AS version"),
            {},
        )
    assert rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert rows(table.read(spark.range(4, 5))) == [(4, 4)]
    assert len(SnapshotTable(spark, str(tmp_path)).folders) == 2


def test_replace_rejects_overwriting_undeclared_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(4), "id % 2")
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace(spark.range(2), "id % 2", replaced=[0])
    assert table.read().count() == 4


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="must be named"):
        BatchTable(spark, str(tmp_path)).append(spark.range(1), "x/../..")
