"""Verify sketch error bounds and sampling guarantees against exact results."""

import numpy as np
import pytest

from homemarket.operators.sampling import (
    frequent_combinations,
    sketch_quantiles,
    stratified_sample,
)
from homemarket.queries.market import summaries
from homemarket.queries.offices import dealings
from homemarket.queries.quality import audits, profiles
from homemarket.queries.sales import outliers
from tests.support import rows, run_duckdb_query


@pytest.fixture(params=["awkward_warehouse", "sample_warehouse"])
def warehouse(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(
    values, estimate: float, probability: float, rank_error: float
) -> None:
    values = values.dropna()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_approximate_percentiles_are_within_rank_error(spark, warehouse):
    values = (
        run_duckdb_query("FROM {profiled_values}", warehouse)
        .groupby(["dataset", "field"])
        .value
    )
    actual = rows(profiles.approx_numeric_profile(spark, warehouse))
    assert len(actual) == 2 * 9 * 5
    for dataset, field, percentile, count, estimate in actual:
        assert count == values.get_group((dataset, field)).count()
        assert_near_rank(
            values.get_group((dataset, field)), estimate, percentile / 100, 0.001
        )


def test_approximate_outlier_filter_reports_applied_iqr_fences(spark, warehouse):
    sales = run_duckdb_query("FROM {typed_sales}", warehouse)
    actual = outliers.approx_outlier_filter(spark, warehouse).collect()
    is_removed = sales.close_price <= 0
    for row in actual:
        assert_near_rank(sales[row.field], row.q1, 0.25, 0.001)
        assert_near_rank(sales[row.field], row.q3, 0.75, 0.001)
        is_outlier = (sales[row.field] < row.lower_fence) | (
            sales[row.field] > row.upper_fence
        )
        assert (row.upper_fence, row.flagged_rows) == (
            row.q3 + 1.5 * (row.q3 - row.q1),
            is_outlier.sum(),
        )
        is_removed |= is_outlier
    assert [row.kept_rows for row in actual] == [(~is_removed).sum()] * 3


def test_merged_sketches_approximate_exact_rollup(spark, warehouse):
    listings = run_duckdb_query(
        "SELECT *, year(listing_contract_date) AS year FROM {typed_listings}", warehouse
    )
    groups = listings.groupby(["county_or_parish", "year"])
    actual = rows(summaries.approx_market_rollup(spark, warehouse))
    assert len(actual) == groups.ngroups
    for county, year, count, distinct_keys, distinct_offices, median_price in actual:
        group = groups.get_group((county, year))
        assert count == len(group)
        assert distinct_keys == pytest.approx(group.listing_key.nunique(), rel=0.05)
        assert distinct_offices == pytest.approx(
            group.list_office_name.nunique(), rel=0.05
        )
        prices = group.list_price[group.list_price > 0]
        if prices.empty:
            assert median_price is None
        else:
            assert_near_rank(prices, median_price, 0.5, 0.02)


def test_frequent_office_pairs(spark, warehouse):
    exact_counts = (
        run_duckdb_query("FROM {typed_sales}", warehouse)
        .groupby(["list_office_name", "buyer_office_name"])
        .size()
    )
    actual = rows(dealings.frequent_office_pairs(spark, warehouse))
    assert {row[:2] for row in actual} >= set(
        exact_counts[exact_counts >= 0.001 * exact_counts.sum()].index
    )
    for list_office, buyer_office, count, total in actual:
        assert total == exact_counts.sum() and exact_counts[
            list_office, buyer_office
        ] >= 0.0005 * total >= abs(count - exact_counts[list_office, buyer_office])


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'warm' ELSE string(id) END AS x"
    )
    actual = dict(rows(frequent_combinations(df, ["x"], 0.01), "x", "approx_rows"))
    assert actual == pytest.approx({"hot": 20_000, "warm": 800}, abs=150)


def test_sketch_error_bounds_hold_when_partitions_exceed_merge_branches(spark):
    df = spark.range(0, 1_000_000, numPartitions=120).selectExpr(
        "id AS rising",
        "double(NULL) AS absent",
        "IF(id % 90 = 0, 'thin', IF(id < 15000, 'local', string(id))) AS x",
    )
    quantiles = {
        row.field: row
        for row in sketch_quantiles(
            df, ["rising", "absent"], [0.25, 0.9], 2000
        ).collect()
    }
    assert quantiles["rising"].value_count == 1_000_000 and tuple(
        quantiles["absent"]
    ) == ("absent", 0, None)
    assert quantiles["rising"].estimates == pytest.approx([250_000, 900_000], abs=1000)
    frequent_items = dict(
        rows(frequent_combinations(df, ["x"], 0.01), "x", "approx_rows")
    )
    assert frequent_items == pytest.approx({"thin": 11_112, "local": 14_833}, abs=2500)


def test_sketches_handle_empty_tables(spark, empty_warehouse):
    assert rows(profiles.approx_numeric_profile(spark, empty_warehouse)) == []
    assert rows(dealings.frequent_office_pairs(spark, empty_warehouse)) == []
    fences = outliers.approx_outlier_filter(spark, empty_warehouse).collect()
    assert [
        (row.value_count, row.q1, row.upper_fence, row.kept_rows) for row in fences
    ] == [(0, None, None, 0)] * 3


def test_review_sample_contains_only_flagged_rows(spark, warehouse):
    flagged = run_duckdb_query("FROM {flagged_records}", warehouse)
    sample_df = audits.review_sample_by_flag(spark, warehouse)
    strata = sample_df.toPandas().groupby(["dataset", "flag"])
    assert strata.ngroups == 6
    for (dataset, flag), sampled_rows in strata:
        stratum_row_ids = set(
            flagged.row_id[(flagged.dataset == dataset) & flagged[flag]]
        )
        assert sorted(sampled_rows.draw_no) == list(
            range(1, min(50, len(stratum_row_ids)) + 1)
        )
        assert (
            sampled_rows.row_id.is_unique
            and set(sampled_rows.row_id) <= stratum_row_ids
        )
        assert set(sampled_rows.flagged_rows) == {
            len(stratum_row_ids)
        } and sampled_rows.sample_weight.sum() == pytest.approx(len(stratum_row_ids))


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(20_000).selectExpr("id", "id % 20 AS stratum")
    sampled_rows = rows(stratified_sample(df, ["stratum"], "id", 50), "id", "draw_no")
    assert sampled_rows == rows(
        stratified_sample(df.repartition(7), ["stratum"], "id", 50), "id", "draw_no"
    )
    bin_counts, _ = np.histogram(
        [row_id for row_id, _ in sampled_rows], bins=4, range=(0, 20_000)
    )
    assert bin_counts.min() > 200
