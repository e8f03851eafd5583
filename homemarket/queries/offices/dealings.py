"""Office market share rankings and transaction network analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.operators.aggregation import summarize
from homemarket.operators.network import find_communities, page_rank
from homemarket.operators.sampling import frequent_combinations
from homemarket.operators.sizing import join_lookup
from homemarket.operators.tables import drop_null_rows
from homemarket.queries import inputs
from homemarket.sources.scratch import materialize

OFFICE_COLUMNS = ("list_office_name", "buyer_office_name")
TOP_OFFICE_COUNT = 10
FREQUENT_PAIR_SHARE = 0.001


def office_market_share(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top ten listing offices by sales volume per county and year, with the market's Herfindahl index."""
    market_keys = ["county_or_parish", "close_year"]
    sales = inputs.read_priced_sales(
        spark, warehouse, "county_or_parish", "close_date", *OFFICE_COLUMNS
    )
    sales = sales.withColumn("close_year", F.expr("year(date(close_date))"))
    office_stats = materialize(
        summarize(
            drop_null_rows(sales, [*market_keys, "list_office_name"]),
            [*market_keys, "list_office_name"],
            closed_sales="count(*)",
            volume="sum(close_price)",
            in_house_sales="count_if(buyer_office_name = list_office_name)",
        )
    )
    market_totals = summarize(
        office_stats, market_keys, total="sum(volume)", squares="sum(volume * volume)"
    )
    # Filter directly on the rank so each task shuffles only its local top ten per market.
    rank_sql = "row_number() OVER (PARTITION BY county_or_parish, close_year ORDER BY volume DESC, list_office_name)"
    top_offices = office_stats.withColumn("office_rank", F.expr(rank_sql)).filter(
        f"office_rank <= {TOP_OFFICE_COUNT}"
    )
    return top_offices.join(market_totals, market_keys).selectExpr(
        *market_keys,
        "bigint(office_rank) AS office_rank",
        "list_office_name",
        "closed_sales",
        "volume",
        "in_house_sales",
        "volume / total AS volume_share",
        "least(squares / (total * total), 1) AS market_concentration",
    )


def frequent_office_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find listing and buyer office pairs that account for at least 0.1% of sales, using approximate counts."""
    pairs = frequent_combinations(
        inputs.sales(spark, warehouse, *OFFICE_COLUMNS),
        OFFICE_COLUMNS,
        FREQUENT_PAIR_SHARE,
    )
    return pairs.toDF(*OFFICE_COLUMNS, "approx_sales", "total_sales")


def _build_office_edges(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build directed edges from buyer office to listing office, weighted by sale count and excluding in-house sales."""
    sales = (
        inputs.sales(spark, warehouse, *OFFICE_COLUMNS)
        .toDF("target", "source")
        .filter("source != target")
    )
    return summarize(sales, ["source", "target"], weight="count(*)")


def office_network_rank(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each office's PageRank. An office scores higher when its buyers come from high-scoring offices."""
    return page_rank(_build_office_edges(spark, warehouse)).toDF(
        "office_name", "listed_sales", "bought_sales", "score"
    )


def office_communities(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect communities in the office transaction graph, naming each after its office with the most deals.

    ``deals`` counts an office's sales with other offices; ``deals_within`` counts those within its own community.
    """
    edges = materialize(_build_office_edges(spark, warehouse))
    memberships = materialize(find_communities(edges))
    for endpoint in ("source", "target"):
        edges = join_lookup(
            edges,
            memberships.toDF(endpoint, f"{endpoint}_community"),
            [endpoint],
            "inner",
        )
    endpoints = edges.selectExpr(
        "stack(2, source, source_community, target, target_community) AS (office_name, label)",
        "weight",
        "source_community = target_community AS is_within",
    )
    office_stats = materialize(
        summarize(
            endpoints,
            ["office_name", "label"],
            deals="sum(weight)",
            deals_within="sum(IF(is_within, weight, 0))",
        )
    )
    communities = summarize(
        office_stats,
        ["label"],
        community="min_by(office_name, struct(-deals, office_name))",
        community_size="count(*)",
    )
    return join_lookup(office_stats, communities, ["label"], "inner").select(
        "office_name", "community", "community_size", "deals", "deals_within"
    )
