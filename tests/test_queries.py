"""Check that each query with a SQL definition returns the same result as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from homemarket.queries.catalog import QUERIES
from homemarket.queries.definitions import get_sql_definition
from tests.support import (
    LARGE_INPUT_CONF,
    NO_BROADCAST_CONF,
    assert_matches_sql,
    configured,
    get_executed_plan,
)

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]

# Queries that take a different code path for large groups or multi-part exports.
SIZE_DEPENDENT_QUERIES = [
    "replacement_file_changes",
    "stream_export_files",
    "stream_listing_sale_matches",
    "monthly_market_summary",
    "market_rollup",
    "segments_by_office_pair",
    "outlier_filter_impact",
    "local_price_outliers",
    "fill_missing_coordinates",
    "relisting_spells",
    "profile_residential_records",
    "flag_and_filter_outliers",
    "segments_by_property_type",
    "district_market_summary",
    "district_overlap_bias",
    "market_summary_without_repeats",
    "price_map_grid",
    "mortgage_payment_by_city",
    "rate_sensitivity_by_county",
    "listing_cohort_conversion",
    "stabilize_small_group_ratios",
]

# Queries that join a table that grows with the input and is broadcast only while it is small enough.
BROADCAST_QUERIES = [
    "one_district_per_listing",
    "nearest_district_for_unmatched",
    "refresh_market_summary",
    "upsert_current_listings",
    "stream_price_change_alerts",
    "city_price_trends",
    "price_band_distribution",
    "sold_above_below_list",
    "market_figure_revisions",
    "numeric_field_correlations",
    "comparable_sales",
    "sales_hotspots",
    "resolve_home_identities",
    "standardize_names",
    "office_market_share",
]

EMPTY_INPUT_QUERIES = [
    "monthly_market_summary",
    "profile_residential_records",
    "quality_flag_counts",
    "rate_coverage_check",
    "district_match_rate",
    "iqr_fences",
    "outlier_filter_impact",
    "export_file_manifest",
    "sales_hotspots",
    "stream_first_report_of_sales",
    "stream_listing_sale_matches",
    "stream_price_change_alerts",
    "refresh_market_summary",
    "clean_and_flag_records",
    "engineer_sale_features",
    "comparable_sales",
    "market_figure_revisions",
    "numeric_field_correlations",
    "stabilize_small_group_ratios",
    "match_sales_to_stored_layers",
]


def check(spark, name: str, warehouse: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, warehouse)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(result_df)
    )
    assert_matches_sql(result_df, get_sql_definition(query), warehouse)


class QueryComparisonBase:
    """Run a test class's selected queries concurrently, since planning dominates runtime on small inputs."""

    warehouse = "awkward_warehouse"
    settings: dict = {}

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark):
        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        warehouse = request.getfixturevalue(cls.warehouse)
        with configured(spark, cls.settings), ThreadPoolExecutor(
            5
        ) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
            pools = {
                name: stream_pool if name.startswith("stream_") else batch_pool
                for name in query_names
            }
            yield {
                name: pool.submit(check, spark, name, warehouse)
                for name, pool in pools.items()
            }

    def test_query(self, outcomes, name):
        outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnEdgeCaseRows(QueryComparisonBase):
    pass


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
class TestWithLargeGroups(QueryComparisonBase):
    settings = LARGE_INPUT_CONF


@pytest.mark.parametrize("name", BROADCAST_QUERIES)
class TestWithBroadcastDisabled(QueryComparisonBase):
    settings = NO_BROADCAST_CONF


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
class TestOnEmptyTables(QueryComparisonBase):
    warehouse = "empty_warehouse"
