"""Listing history. A listing is re-exported whenever it changes, and a home can be relisted under new listing keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import home_key, quoted
from homemarket.operators.sizing import has_small_inputs
from homemarket.settings import MAX_GROUP_ROWS

EXPORT_ORDER = ("exported_at", "row_id")

_HOME_KEYS = ("postal_code", "address")
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Keep buckets much smaller than a partition, so that a bucket of non-skewed homes stays below the skew threshold.
_HOME_BUCKETS_PER_PARTITION = 256


def latest_rows(
    df: DataFrame,
    keys: Sequence[str] = ("listing_key",),
    order: Sequence[str] = EXPORT_ORDER,
    **aggregates: str,
) -> DataFrame:
    """Return the latest row per key by ``order``. Columns in ``aggregates`` are aggregated over all the key's rows.

    Uses an aggregation instead of a window, so each task reduces even a hot key to one row before the shuffle.
    """
    value_columns = ", ".join(
        quoted(column) for column in df.columns if column not in (*keys, *aggregates)
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.expr(
                f"max_by(struct({value_columns}), struct({', '.join(order)})) AS _latest"
            ),
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            ),
        )
        .select(*keys, "_latest.*", *aggregates)
    )


def current_versions(records: DataFrame, keep_unkeyed: bool = False) -> DataFrame:
    """Return the latest version of each listing. Null-key rows can't be deduplicated, so all are kept or dropped."""
    if not keep_unkeyed:
        return latest_rows(records.filter("listing_key IS NOT NULL"))
    with_fallback_key = records.withColumn(
        "_unkeyed_row", F.expr("IF(listing_key IS NULL, row_id, NULL)")
    )
    return latest_rows(with_fallback_key, ["listing_key", "_unkeyed_row"]).drop(
        "_unkeyed_row"
    )


def deduplicate_per_export(records: DataFrame) -> DataFrame:
    """Keep the last row per listing key and export, which caps a key's row count at the number of exports."""
    return latest_rows(
        records.filter("listing_key IS NOT NULL"),
        ["listing_key", "exported_at"],
        ["row_id"],
    )


def version_history(
    listings: DataFrame, tracked_columns: Sequence[str] = ("mls_status", "list_price")
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per listing and run of exports with unchanged tracked columns."""
    window_spec = "PARTITION BY listing_key ORDER BY exported_at"
    values = f"struct({', '.join(tracked_columns)})"
    return (
        deduplicate_per_export(
            listings.select("listing_key", *EXPORT_ORDER, *tracked_columns)
        )
        .withColumn(
            "is_change",
            F.expr(f"{values} IS DISTINCT FROM lag({values}) OVER ({window_spec})"),
        )
        .withColumn("version_no", F.expr(f"count_if(is_change) OVER ({window_spec})"))
        .groupBy("listing_key", "version_no", *tracked_columns)
        .agg(
            F.expr("min(exported_at) AS valid_from"), F.expr("count(*) AS export_count")
        )
        .selectExpr(
            "listing_key",
            "version_no",
            *tracked_columns,
            "valid_from",
            "lead(valid_from) OVER (PARTITION BY listing_key ORDER BY version_no) AS valid_to",
            "export_count",
        )
    )


def reconcile(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return listings whose latest listing and sold records disagree, labelled with the first issue found."""

    def select_latest(records: DataFrame, prefix: str) -> DataFrame:
        return current_versions(records).selectExpr(
            "listing_key",
            f"row_id AS {prefix}_row_id",
            f"mls_status AS {prefix}_status",
            f"close_price AS {prefix}_close_price",
            f"date(close_date) AS {prefix}_close_day",
        )

    issue = """CASE
        WHEN listing_row_id IS NULL THEN 'sale_without_listing'
        WHEN sold_row_id IS NULL THEN IF(listing_status = 'Closed', 'closed_without_sale', NULL)
        WHEN listing_status IS DISTINCT FROM 'Closed' THEN 'listing_not_closed'
        WHEN listing_close_price IS DISTINCT FROM sold_close_price THEN 'price_differs'
        WHEN listing_close_day IS DISTINCT FROM sold_close_day THEN 'date_differs'
    END AS issue"""
    return (
        select_latest(listings, "listing")
        .join(select_latest(sales, "sold"), "listing_key", "full")
        .selectExpr(
            "listing_key",
            issue,
            "listing_row_id",
            "sold_row_id",
            "listing_close_price",
            "sold_close_price",
        )
        .filter("issue IS NOT NULL")
    )


def resale_pairs(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale of the same home.

    Same-day sales of a home are deduplicated, so each window partition has at most one row per calendar day.
    """
    valid_sales = (
        current_versions(sales)
        .filter("close_price > 0 AND close_date IS NOT NULL")
        .select(
            home_key().alias("home"),
            F.expr("date(close_date) AS close_day"),
            "row_id",
            "county_or_parish",
            "close_price",
        )
        .filter("home IS NOT NULL")
    )
    previous_sale = "lag(struct(row_id, close_day, close_price)) OVER (PARTITION BY home ORDER BY close_day)"
    return (
        latest_rows(valid_sales, ["home", "close_day"], ["row_id"])
        .withColumn("previous", F.expr(previous_sale))
        .filter("previous IS NOT NULL")
        .selectExpr(
            "row_id",
            "previous.row_id AS previous_row_id",
            "county_or_parish",
            "close_day",
            "previous.close_day AS previous_close_day",
            "bigint(datediff(close_day, previous.close_day)) AS held_days",
            "close_price / previous.close_price AS resale_ratio",
        )
    )


def listing_spells(listings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize listings into spells, merging those of a home delisted unsold and relisted within ``max_gap_days``.

    Uses one window partition per home, except for skewed keys: a placeholder address can account for a large share
    of all listings. Only skewed homes incur the extra shuffles of :func:`_merge_spells_in_slices`.
    """
    current = (
        _with_home_keys(current_versions(listings))
        .filter("listing_contract_date IS NOT NULL AND days_on_market >= 0")
        .selectExpr(
            *_HOME_KEYS,
            "date(listing_contract_date) AS start_day",
            "listing_key",
            "mls_status",
            "floor(days_on_market) AS days",
        )
    )
    non_skewed, skewed = _split_skewed_homes(current, _with_home_keys(listings))
    spells = _merge_spells(_listings_to_spells(non_skewed), _HOME_KEYS, max_gap_days)
    if skewed is not None:
        spells = spells.unionByName(
            _merge_spells_in_slices(_listings_to_spells(skewed), max_gap_days)
        )
    return spells.selectExpr(
        "first_listing_key",
        "last.listing_key AS last_listing_key",
        "start_day",
        "last.mls_status AS last_status",
        "listing_count",
        "cumulative_days",
    )


def _with_home_keys(listings: DataFrame) -> DataFrame:
    """Normalise ``postal_code`` and ``address``, dropping listings without a home key."""
    keyed = listings.withColumn("home", home_key()).filter("home IS NOT NULL")
    return keyed.withColumns({key: F.col(f"home.{key}") for key in _HOME_KEYS})


def _split_skewed_homes(
    current: DataFrame, exports: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split current listings into non-skewed homes, partitioned by home, and skewed homes (None if there are none).

    A home is skewed if its row count exceeds ``MAX_GROUP_ROWS`` or the mean partition size. All exported rows are
    counted by hash bucket to avoid shuffling addresses, so every home in a skewed bucket is treated as skewed.
    """
    if has_small_inputs(exports):
        return current.repartition(*_HOME_KEYS), None
    spark = exports.sparkSession
    partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(
        F.xxhash64(*_HOME_KEYS), F.lit(partitions * _HOME_BUCKETS_PER_PARTITION)
    )
    bucket_counts = exports.groupBy(bucket.alias("bucket")).count()
    rows_per_partition = bucket_counts.select(F.sum("count") / partitions).scalar()
    skew_threshold = F.least(rows_per_partition, F.lit(MAX_GROUP_ROWS.of(spark)))
    skewed_buckets = [
        row.bucket
        for row in bucket_counts.filter(F.col("count") > skew_threshold).collect()
    ]

    # Set the partition count explicitly: AQE coalesces by bytes, which would give each task more narrow rows to sort.
    non_skewed = current.filter(~bucket.isin(skewed_buckets)).repartition(
        partitions, *_HOME_KEYS
    )
    return non_skewed, (
        current.filter(bucket.isin(skewed_buckets)) if skewed_buckets else None
    )


def _listings_to_spells(listings: DataFrame) -> DataFrame:
    """Convert each listing to a single-listing spell."""
    return listings.selectExpr(
        *_HOME_KEYS,
        "start_day",
        "listing_key AS first_listing_key",
        "struct(listing_key, mls_status, unix_date(start_day) + double(days) AS end_day) AS last",
        "1L AS listing_count",
        "days AS cumulative_days",
    )


def _merge_spells_in_slices(spells: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each home's consecutive spells without putting all its rows in one window partition.

    Spells are range-partitioned and merged within each partition. Only a home's first and last spell in a partition
    can cross a partition boundary, so a second pass merges those.
    """
    keys = (*_HOME_KEYS, "scope")
    partitioned = spells.repartitionByRange(
        *_HOME_KEYS, "start_day", "first_listing_key"
    )
    locally_merged = _merge_spells(
        partitioned.withColumn("scope", F.spark_partition_id()), keys, max_gap_days
    )
    is_boundary = f"spell IN (1, max(spell) OVER (PARTITION BY {', '.join(keys)}))"
    rescoped = locally_merged.withColumn(
        "scope", F.expr(f"IF({is_boundary}, NULL, first_listing_key)")
    )
    return _merge_spells(rescoped, keys, max_gap_days).drop("scope")


def _merge_spells(
    spells: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Merge consecutive spells with the same ``keys``, numbering the results in the ``spell`` column."""
    order = "start_day, first_listing_key"
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    is_within_gap = f"unix_date(start_day) - before.end_day <= {max_gap_days}"
    is_continuation = f"before.mls_status IS DISTINCT FROM 'Closed' AND {is_within_gap}"
    return (
        spells.withColumn("before", F.expr(f"lag(last) OVER ({window_spec})"))
        .withColumn(
            "spell",
            F.expr(f"count_if(({is_continuation}) IS NOT TRUE) OVER ({window_spec})"),
        )
        .groupBy(*keys, "spell")
        .agg(
            F.expr("min(start_day) AS start_day"),
            F.expr(f"min_by(first_listing_key, struct({order})) AS first_listing_key"),
            F.expr(f"max_by(last, struct({order})) AS last"),
            F.expr("sum(listing_count) AS listing_count"),
            F.expr("try_sum(cumulative_days) AS cumulative_days"),
        )
    )
