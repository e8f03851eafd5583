"""Revisions to published metrics caused by late-arriving and corrected records."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import round_half_even
from homemarket.operators.aggregation import summarize
from homemarket.operators.history import deduplicate_per_export
from homemarket.operators.sizing import join_lookup, checkpoint_and_measure
from homemarket.operators.tables import drop_null_rows
from homemarket.sources.scratch import materialize

# Nested price buckets, from coarsest to finest: all prices, 14% wide, 0.2% wide, and a single price.
_FINE_PRICE_BUCKET = "floor(ln(close_price) * 512)"
_BUCKET_LEVELS = (
    "0L",
    f"shiftright({_FINE_PRICE_BUCKET}, 6)",
    _FINE_PRICE_BUCKET,
    "close_price",
)


def with_validity_intervals(records: DataFrame) -> DataFrame:
    """Return each version of a listing, valid from its export (``since``) to the listing's next export (``until``).

    A row without a listing key is never superseded.
    """
    next_exported_at = F.expr(
        "lead(exported_at) OVER (PARTITION BY listing_key ORDER BY exported_at)"
    )
    keyed_versions = deduplicate_per_export(records).withColumn(
        "until", next_exported_at
    )
    versions = keyed_versions.unionByName(
        records.filter("listing_key IS NULL"), allowMissingColumns=True
    )
    return versions.withColumnRenamed("exported_at", "since")


def compute_metric_revisions(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row per group for each export that changed its ``closed_sales`` or exact ``median_close_price``.

    ``sales`` must have a positive ``close_price`` and the columns from :func:`with_validity_intervals`. To avoid
    replicating sales for every export, running counts per coarse price bucket locate each export's median, and only
    that bucket is refined. Each export thus joins to a few dozen buckets at a time, not every bucket in its group.
    """
    keys = list(keys)
    export_keys = [*keys, "exported_at"]
    export_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY exported_at)"
    deltas = sales.selectExpr(
        *keys, "close_price", "stack(2, since, 1, until, -1) AS (changed_at, change)"
    )
    deltas = materialize(
        summarize(
            deltas.filter("changed_at IS NOT NULL"),
            [*keys, "close_price", "changed_at"],
            change="sum(change)",
        )
    )
    exports = summarize(
        deltas.withColumnRenamed("changed_at", "exported_at"),
        export_keys,
        sales_change="sum(change)",
    )
    exports = materialize(
        drop_null_rows(exports, keys).withColumn(
            "closed_sales", F.expr(f"sum(sales_change) {export_window}")
        )
    )
    targets = exports.filter("closed_sales > 0").selectExpr(
        *export_keys,
        "posexplode(array((closed_sales - 1) DIV 2, closed_sales DIV 2)) AS (side, rank)",
        "0L AS band",
    )
    for coarse, fine in pairwise(_BUCKET_LEVELS):
        targets = _refine_median_buckets(
            targets,
            deltas.selectExpr("*", f"{coarse} AS band", f"{fine} AS part"),
            keys,
        )
    lower, upper = (f"min(band) FILTER (WHERE side = {side})" for side in (0, 1))
    medians = summarize(
        targets,
        export_keys,
        median_close_price=round_half_even(f"{lower} / 2 + {upper} / 2"),
    )

    return (
        join_lookup(exports, checkpoint_and_measure(medians), export_keys)
        .withColumn(
            "earlier_median", F.expr(f"lag(median_close_price) {export_window}")
        )
        .filter(
            "sales_change != 0 OR median_close_price IS DISTINCT FROM earlier_median"
        )
        .withColumn("revision_no", F.expr(f"bigint(row_number() {export_window})"))
        .select(
            *keys,
            "exported_at",
            "revision_no",
            "closed_sales",
            "sales_change",
            "median_close_price",
        )
    )


def _refine_median_buckets(
    targets: DataFrame, deltas: DataFrame, keys: list[str]
) -> DataFrame:
    """Narrow each target rank to the sub-bucket (``part``) that contains it.

    A target is the lower or upper ``side`` of an export's median, with its bucket (``band``) and its zero-based
    ``rank`` within that bucket.
    """
    target_keys = [*keys, "exported_at", "side"]
    deltas = summarize(
        deltas, [*keys, "band", "part", "changed_at"], change="sum(change)"
    )
    as_of_deltas = join_lookup(
        deltas, checkpoint_and_measure(targets), [*keys, "band"], "inner"
    ).filter("changed_at <= exported_at")
    return (
        summarize(as_of_deltas, [*target_keys, "rank", "part"], size="sum(change)")
        .withColumn(
            "below",
            F.expr(
                f"sum(size) OVER (PARTITION BY {', '.join(target_keys)} ORDER BY part) - size"
            ),
        )
        .filter("rank >= below AND rank < below + size")
        .selectExpr(*target_keys, "rank - below AS rank", "part AS band")
    )
