"""Sampling and sketch-based summaries of tables that are too large to inspect or store in full."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import quoted
from homemarket.operators.aggregation import summarize, summarize_each
from homemarket.operators.sizing import coalesce_for_sketching
from homemarket.operators.tables import drop_null_rows
from homemarket.sources.scratch import materialize

# HLL distinct-count sketches use 2 ** 14 registers (error under 1%); KLL quantile sketches have about 0.35% rank error.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 800
_QUANTILE_SKETCH_SIZES = range(8, 65_536)

# Per-task sketches are first merged into this many buckets, so no single task has to merge them all.
_SKETCH_MERGE_BUCKETS = 100


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, adding ``draw_no``, ``stratum_rows`` and ``sample_weight``.

    Rows are ordered by a hash of their ID, so the sample depends on the seed but not on row order or
    partitioning. Each task shuffles only its own top ``size`` rows per stratum.
    """
    keys = ", ".join(strata)
    rank_sql = f"row_number() OVER (PARTITION BY {keys} ORDER BY xxhash64({seed}, {keys}, {id_column}), {id_column})"
    return (
        rows.withColumn("draw_no", F.expr(rank_sql))
        .filter(f"draw_no <= {size}")
        .join(summarize(rows, strata, stratum_rows="count(*)"), list(strata))
        .withColumns(
            {
                "draw_no": F.expr("bigint(draw_no)"),
                "sample_weight": F.expr(f"stratum_rows / least(stratum_rows, {size})"),
            }
        )
    )


def _build_partial_sketches(
    rows: DataFrame, keys: Sequence[str], **sketch_exprs: str
) -> DataFrame:
    bucketed = coalesce_for_sketching(rows).withColumn(
        "_branch", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
    )
    return summarize(bucketed, [*keys, "_branch"], **sketch_exprs)


def sketch_quantiles(
    table: DataFrame,
    fields: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``value_count`` and quantile ``estimates`` for each group and ``field`` in a single pass.

    Each estimate is an observed value. Its rank error is within ``1 / accuracy`` with 99% confidence and very rarely
    twice that. Results are exact for up to ``3 * accuracy`` values. Estimates are null for a field with no values.
    """
    if (size := 3 * accuracy) not in _QUANTILE_SKETCH_SIZES:
        raise ValueError(
            f"accuracy must be between 3 and {_QUANTILE_SKETCH_SIZES[-1] // 3}"
        )
    aliases = {field: f"_sketch{index}" for index, field in enumerate(fields)}
    sketches = {
        alias: f"kll_sketch_agg_double(double({quoted(field)}), {size})"
        for field, alias in aliases.items()
    }
    merge_exprs = {
        field: {"sketch": f"kll_merge_agg_double({alias}, {size})"}
        for field, alias in aliases.items()
    }
    ranks = ", ".join(f"{probability}D" for probability in probabilities)
    return summarize_each(
        _build_partial_sketches(table, keys, **sketches), "field", merge_exprs, keys
    ).selectExpr(
        *keys,
        "field",
        "kll_sketch_get_n_double(sketch) AS value_count",
        f"IF(value_count > 0, kll_sketch_get_quantile_double(sketch, array({ranks})), NULL) AS estimates",
    )


def frequent_combinations(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the combinations of string values that occur in at least a ``min_support`` fraction of the rows.

    The result includes ``approx_rows`` and ``total_rows``. Each task keeps a fixed-size frequent-items sketch, so the
    long tail is never shuffled. Frequencies are off by at most ``min_support / 4``, and nothing below
    ``min_support / 2`` is reported. Rows with a null in any of the columns are excluded.
    """
    max_items = int(24 / min_support)
    top_k = (
        f"approx_top_k(to_json(array({', '.join(columns)})), {max_items}, {max_items})"
    )
    partials = materialize(
        _build_partial_sketches(
            drop_null_rows(rows, columns), [], top=top_k, row_count="count(*)"
        )
    )
    (total_rows,) = partials.selectExpr("coalesce(sum(row_count), 0)").first()
    value_exprs = (
        f"from_json(item, 'array<string>')[{index}] AS {column}"
        for index, column in enumerate(columns)
    )
    return (
        summarize(partials.selectExpr("inline(top)"), ["item"], count="sum(count)")
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
        .filter(f"count >= {0.75 * min_support!r}D * total_rows")
        .selectExpr(*value_exprs, "count AS approx_rows", "total_rows")
    )


def listing_sketches(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build mergeable, bounded-size sketches of each group's listings, offices and list prices."""
    return summarize(
        coalesce_for_sketching(listings),
        keys,
        row_count="count(*)",
        listings=f"hll_sketch_agg(listing_key, {_DISTINCT_SKETCH_BITS})",
        # HLL sketches ignore empty strings, so add a prefix to count an empty office name too.
        offices=f"hll_sketch_agg(concat('.', list_office_name), {_DISTINCT_SKETCH_BITS})",
        list_prices=f"kll_sketch_agg_double(IF(list_price > 0, list_price, NULL), {_QUANTILE_SKETCH_SIZE})",
    )


def merge_listing_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`listing_sketches` into estimates for coarser groups, counting shared listings and offices once."""
    merged = summarize(
        sketches,
        keys,
        row_count="sum(row_count)",
        approx_listings="hll_sketch_estimate(hll_union_agg(listings))",
        approx_offices="hll_sketch_estimate(hll_union_agg(offices))",
        list_prices="kll_merge_agg_double(list_prices)",
    )
    median_sql = "IF(kll_sketch_get_n_double(list_prices) > 0, kll_sketch_get_quantile_double(list_prices, 0.5D), NULL)"
    return merged.withColumn("approx_median_list_price", F.expr(median_sql)).drop(
        "list_prices"
    )
