"""Comparable sales: an exact spatiotemporal k-nearest-neighbour join.

Pairing each sale with all others within the radius would be quadratic in dense areas. Instead:

* Sales with the same subtype, location and day share one query, and only those that can win a tie are candidates.
* Candidates are partitioned into boxes, initially one per grid cell. Oversized boxes are recursively split in sixteen.
* Each query first finds the top k in its own box. For most queries, no other box is close enough to matter.
* The remaining queries descend the box hierarchy. Boxes with enough sales in the lookback window bound the search
  radius; boxes beyond that radius or with no sales in the window are pruned.

This limits the size of each box, and each query shuffles only a few rows regardless of local sales density.
"""

import itertools
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from homemarket.functions.geometry import MEAN_EARTH_RADIUS_METRES
from homemarket.operators import neighbours
from homemarket.operators.neighbours import TIE_TOLERANCE_METRES, nearest_in_box
from homemarket.operators.sizing import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)
from homemarket.operators.tables import union_by_name
from homemarket.settings import MAX_GROUP_ROWS
from homemarket.sources.scratch import materialize

# Pickle the helper module by value so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(neighbours)

_METRES_PER_DEGREE = math.radians(MEAN_EARTH_RADIUS_METRES)

# Sales closer than this are treated as co-located, since further splitting would not separate them.
_MIN_DEGREES = 1e-13

# Each distinct point is queried once, identified by its lowest row id.
_POINT_KEYS = ["property_sub_type", "latitude", "longitude", "day"]
_SEARCH_COLUMNS = ["row_id", *_POINT_KEYS, "is_shared"]
_PROBE_COLUMNS = [*_SEARCH_COLUMNS, "home", "box", "is_cut"]


@dataclass(frozen=True)
class ComparableRule:
    """Criteria for selecting comparable sales of the same subtype: count, search radius and lookback window."""

    count: int = 5
    within_metres: float = 2000.0
    within_days: int = 180

    @property
    def cell_degrees(self) -> float:
        """Grid cell size in degrees: a power of two large enough that few searches cross a cell boundary."""
        return 2.0 ** math.ceil(math.log2(24 * self.within_metres / _METRES_PER_DEGREE))


def find_comparables(
    sales: DataFrame, rule: ComparableRule = ComparableRule(), crowd: int = 65_536
) -> DataFrame:
    """Find each sale's nearest earlier sales of the same subtype, ranked by distance in millimetres, then row id.

    ``sales`` needs a unique ``row_id`` and non-null ``property_sub_type``, ``close_date``, ``close_price`` and
    coordinates away from the poles and the date line. ``crowd`` is the number of sales above which a box is split; it
    affects only performance and task memory.
    """
    day = F.expr("unix_date(date(close_date))")
    sales = materialize(
        sales.withColumn("day", day).select("row_id", "close_price", *_POINT_KEYS)
    )
    pairs = candidate_pairs(sales, rule, crowd)
    rank = "bigint(row_number() OVER (PARTITION BY row_id ORDER BY rint(distance_m * 1000), comp_row_id))"
    reranked_pairs = (
        pairs.filter("NOT is_settled")
        .withColumn("comp_rank", F.expr(rank))
        .filter(f"comp_rank <= {rule.count}")
    )
    nearest_pairs = pairs.filter("is_settled").unionByName(reranked_pairs)

    comp_columns = [
        "comp_rank",
        "comp_row_id",
        "comp_close_price",
        "distance_m",
        "days_before",
    ]
    comps_by_point = (
        nearest_pairs.filter("is_shared")
        .groupBy(*_POINT_KEYS)
        .agg(F.collect_list(F.struct(*comp_columns)).alias("comps"))
    )
    shared_comps = join_lookup(sales, comps_by_point, _POINT_KEYS, "inner").selectExpr(
        "row_id", "inline(comps)"
    )
    return (
        nearest_pairs.filter("NOT is_shared")
        .select("row_id", *comp_columns)
        .unionByName(shared_comps)
    )


def candidate_pairs(sales: DataFrame, rule: ComparableRule, crowd: int) -> DataFrame:
    """Pair each query with the top k sales of every box that can't be pruned. ``sales`` needs a numeric ``day``.

    ``comp_rank`` is the rank within the ``box``. ``is_settled`` marks queries resolved entirely within their own box,
    and ``is_shared`` marks queries that represent multiple sales.
    """
    point_window = f"OVER (PARTITION BY {', '.join(_POINT_KEYS)} ORDER BY row_id)"
    candidates = materialize(
        sales.dropna(subset=_POINT_KEYS)
        .withColumn("tie_order", F.expr(f"row_number() {point_window}"))
        .filter(f"tie_order <= {max(rule.count, 2)}")
        .withColumn("is_shared", F.expr(f"lead(tie_order) {point_window} IS NOT NULL"))
        .selectExpr(*_SEARCH_COLUMNS, "close_price", "tie_order = 1 AS is_search")
    )
    levels = _subdivide_boxes(candidates, rule, crowd)
    leaf_boxes = checkpoint_and_measure(
        union_by_name([boxes.table for boxes in levels])
        .filter("NOT is_cut")
        .select("box")
        .distinct()
    )
    candidates_by_depth = candidates.withColumn(
        "depth", F.expr(f"explode(sequence(0, {len(levels) - 1}))")
    )
    indexed_sales = join_lookup(
        candidates_by_depth.withColumn("box", _containing_box_key("depth", rule)),
        leaf_boxes,
        ["box"],
        "left_semi",
    )

    own_box_results = materialize(_search_own_boxes(indexed_sales, rule))
    probes = _build_probes(own_box_results.filter("NOT is_settled"), levels, rule)
    probe_results = materialize(
        _search_probed_boxes(probes, indexed_sales, rule).withColumn(
            "is_settled", F.lit(False)
        )
    )
    return (
        own_box_results.unionByName(probe_results)
        .selectExpr(
            *_SEARCH_COLUMNS, "box", "is_settled", "posexplode(comps) AS (place, comp)"
        )
        .selectExpr(
            *_SEARCH_COLUMNS, "box", "is_settled", "place + 1L AS comp_rank", "comp.*"
        )
    )


def _grid_index(degrees: str, depth: int | str, rule: ComparableRule) -> str:
    return f"floor(({degrees}) / {rule.cell_degrees!r}D * shiftleft(1L, 2 * {depth}))"


def _box_key(depth: int | str, x: str, y: str) -> Column:
    return F.expr(f"concat_ws('/', property_sub_type, {depth}, {x}, {y})")


def _containing_box_key(depth: int | str, rule: ComparableRule) -> Column:
    return _box_key(
        depth,
        _grid_index("longitude", depth, rule),
        _grid_index("latitude", depth, rule),
    )


def _grid_search_bounds(depth: int | str, rule: ComparableRule) -> list[list[str]]:
    """Return the grid index ranges covered by the search radius, as ``[[min_x, max_x], [min_y, max_y]]``."""
    latitude_span = f"reach / {_METRES_PER_DEGREE!r}D"
    spans = {
        "longitude": f"{latitude_span} / cos(radians(abs(latitude) + {latitude_span}))",
        "latitude": latitude_span,
    }
    return [
        [_grid_index(f"{degrees} {sign} {span}", depth, rule) for sign in "-+"]
        for degrees, span in spans.items()
    ]


def _subdivide_boxes(
    candidates: DataFrame, rule: ComparableRule, crowd: int
) -> list[MeasuredTable]:
    """Split oversized boxes and return the boxes at each depth with their ``parent``. A root cell is its own parent."""
    levels = []
    level_candidates = candidates.withColumn("parent", _containing_box_key(0, rule))
    for depth in itertools.count():
        levels.append(
            checkpoint_and_measure(
                _compute_box_stats(
                    level_candidates.withColumn(
                        "box", _containing_box_key(depth, rule)
                    ),
                    rule,
                    crowd,
                )
            )
        )
        split_boxes = levels[-1].table.filter("is_cut").selectExpr("box AS parent")
        if split_boxes.isEmpty():
            return levels
        level_candidates = candidates.withColumn(
            "parent", _containing_box_key(depth, rule)
        )
        level_candidates = join_lookup(
            level_candidates,
            checkpoint_and_measure(split_boxes.distinct()),
            ["parent"],
            "left_semi",
        )


def _schema_with_comps(queries: DataFrame, sales: DataFrame) -> StructType:
    """Build the output schema of :func:`nearest_in_box`."""
    comp_ddl = "comp_row_id {row_id}, comp_close_price {close_price}, distance_m double, days_before bigint"
    comps_type = ArrayType(StructType.fromDDL(comp_ddl.format_map(dict(sales.dtypes))))
    return StructType(
        [StructField(field.name, field.dataType) for field in queries.schema]
    ).add("comps", comps_type)


def _search_own_boxes(indexed_sales: DataFrame, rule: ComparableRule) -> DataFrame:
    """Find ``comps`` in each query's own box, tighten its radius (``reach``), and flag whether that fits in the box."""
    limits = (rule.count, rule.within_metres, rule.within_days)
    radius = rule.within_metres + TIE_TOLERANCE_METRES
    columns = [*_SEARCH_COLUMNS, "box", "depth"]

    def search_box(sales: pa.Table) -> pa.Table:
        queries = sales.filter(sales["is_search"]).select(columns)
        return nearest_in_box(
            queries.append_column("reach", pa.repeat(radius, len(queries))),
            sales,
            *limits,
        )

    radius_bound = f"least(reach, get(comps, {rule.count - 1}).distance_m + {TIE_TOLERANCE_METRES}D)"
    is_within_box = " AND ".join(
        f"{first} = {last}" for first, last in _grid_search_bounds("depth", rule)
    )
    return (
        indexed_sales.repartition(_search_partition_count(indexed_sales), "box")
        .groupBy("box")
        .applyInArrow(
            search_box,
            _schema_with_comps(
                indexed_sales.select(*columns, F.lit(radius).alias("reach")),
                indexed_sales,
            ),
        )
        .withColumn("reach", F.expr(radius_bound))
        .withColumn("is_settled", F.expr(is_within_box))
        .drop("depth")
    )


def _search_probed_boxes(
    probes: DataFrame, indexed_sales: DataFrame, rule: ComparableRule
) -> DataFrame:
    """Return the probes that find ``comps`` in their target box. Heavily probed boxes are salted to limit skew."""
    limits = (rule.count, rule.within_metres, rule.within_days)
    max_probes = MAX_GROUP_ROWS.of(probes.sparkSession)

    def search_box(queries: pa.Table, sales: pa.Table) -> pa.Table:
        return nearest_in_box(queries, sales, *limits)

    salt_counts = checkpoint_and_measure(
        probes.groupBy("box").agg(F.expr(f"ceil(count(*) / {max_probes}) AS copies"))
    )
    queries = join_lookup(probes, salt_counts, ["box"], "inner").selectExpr(
        "box", "pmod(xxhash64(row_id), copies) AS copy", *_SEARCH_COLUMNS, "reach"
    )
    sales = join_lookup(indexed_sales, salt_counts, ["box"], "inner").selectExpr(
        "box AS own_box",
        "explode(sequence(0L, copies - 1)) AS own_copy",
        "row_id",
        "close_price",
        *_POINT_KEYS[1:],
    )
    num_partitions = _search_partition_count(indexed_sales)
    return (
        queries.repartition(num_partitions, "box", "copy")
        .groupBy("box", "copy")
        .cogroup(
            sales.repartition(num_partitions, "own_box", "own_copy").groupBy(
                "own_box", "own_copy"
            )
        )
        .applyInArrow(search_box, _schema_with_comps(queries, sales))
        .filter("size(comps) > 0")
        .drop("copy")
    )


def _search_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count so Spark doesn't coalesce the small but compute-heavy search partitions."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _build_probes(
    queries: DataFrame, levels: list[MeasuredTable], rule: ComparableRule
) -> DataFrame:
    """Pair each query with every leaf ``box``, other than its own, that may contain one of its comparables."""
    x, y = (
        F.expr(f"explode(sequence({first}, {last}))")
        for first, last in _grid_search_bounds(0, rule)
    )
    probes = queries.withColumn("x", x).withColumn("y", y)
    probes = probes.select(
        *_SEARCH_COLUMNS,
        "reach",
        F.col("box").alias("home"),
        _box_key(0, "x", "y").alias("parent"),
    )
    periods = f"sequence(floor((day - {rule.within_days}) / {rule.within_days}), floor((day - 1) / {rule.within_days}))"
    leaf_probes = []
    for boxes in levels:
        probes = probes.withColumn("period", F.expr(f"explode({periods})"))
        probes = join_lookup(probes, boxes, ["parent", "period"], "inner").filter(
            "box != home"
        )
        probes = materialize(_prune_probes(probes, rule))
        leaf_probes.append(probes.filter("NOT is_cut"))
        probes = probes.filter("is_cut").selectExpr(
            *_SEARCH_COLUMNS, "reach", "home", "box AS parent"
        )
    return (
        leaf_probes[0]
        if len(leaf_probes) == 1
        else materialize(_nearest_boxes(union_by_name(leaf_probes), rule))
    )


def _compute_box_stats(
    candidates: DataFrame, rule: ComparableRule, crowd: int
) -> DataFrame:
    """Compute spatial bounds and the first and k-th sale day from each end per box and period; flag boxes to split."""
    edges = {"south": "min", "north": "max", "west": "min", "east": "max"}
    bounds_exprs = [
        F.expr(f"{agg_func}({edge}) AS {edge}") for edge, agg_func in edges.items()
    ]
    sorted_days = f"sort_array(flatten(collect_list(array_repeat(day, int(least(sales, {rule.count}))))))"
    box_window = "OVER (PARTITION BY box)"
    extent = f"greatest(max(north) {box_window} - min(south) {box_window}, max(east) {box_window} - min(west) {box_window})"
    return (
        candidates.select(
            "parent", "box", "day", "latitude", "latitude", "longitude", "longitude"
        )
        .toDF("parent", "box", "day", *edges)
        .groupBy("parent", "box", "day")
        .agg(F.expr("count(*) AS sales"), *bounds_exprs)
        .groupBy("parent", "box", F.expr(f"floor(day / {rule.within_days}) AS period"))
        .agg(
            F.expr("sum(sales) AS sales"),
            F.expr(f"{sorted_days} AS days"),
            *bounds_exprs,
        )
        .selectExpr(
            *("parent", "box", "period", "sales"),
            *edges,
            f"sum(sales) {box_window} > {crowd} AND {extent} > {_MIN_DEGREES!r}D AS is_cut",
            "days[0] AS first_day",
            "element_at(days, -1) AS last_day",
            f"try_element_at(days, {rule.count}) AS enough_by_day",
            f"try_element_at(days, -{rule.count}) AS enough_from_day",
        )
    )


def _prune_probes(probes: DataFrame, rule: ComparableRule) -> DataFrame:
    """Tighten each query's radius using box statistics, and prune boxes that can't contain any of its comparables.

    A period is as long as the lookback window, so the window overlaps a period only at the start of the query's own
    period or at the end of the previous one.
    """

    def build_distance_expr(
        latitude_delta: str, longitude_delta: str, box_latitude: str
    ) -> str:
        scale = f"cos(radians(latitude)) * cos(radians({box_latitude}))"
        haversine = f"pow(sin(radians({latitude_delta}) / 2), 2) + {scale} * pow(sin(radians({longitude_delta}) / 2), 2)"
        return f"{2 * MEAN_EARTH_RADIUS_METRES!r}D * asin(sqrt(least({haversine}, 1D)))"

    min_distance = build_distance_expr(
        "greatest(south - latitude, latitude - north, 0)",
        "greatest(west - longitude, longitude - east, 0)",
        "greatest(abs(south), abs(north))",
    )
    max_distance = build_distance_expr(
        "greatest(north - latitude, latitude - south)",
        "greatest(east - longitude, longitude - west)",
        "greatest(south, -north, 0)",
    )
    window_start = f"day - {rule.within_days}"
    has_enough_sales = f"first_day >= {window_start} AND enough_by_day < day OR last_day < day AND enough_from_day >= {window_start}"
    guaranteed_sales = f"IF({has_enough_sales}, {rule.count}, IF(first_day >= {window_start} AND last_day < day, sales, 1))"
    probes_in_window = probes.filter(
        f"first_day < day AND last_day >= {window_start}"
    ).selectExpr(
        *_PROBE_COLUMNS,
        "reach",
        f"{min_distance} AS nearest",
        f"{max_distance} AS farthest",
        f"{guaranteed_sales} AS sure_sales",
    )
    return _nearest_boxes(probes_in_window.filter("nearest <= reach"), rule)


def _nearest_boxes(probes: DataFrame, rule: ComparableRule) -> DataFrame:
    """Tighten ``reach`` to a radius guaranteed to contain enough sales; return one row per query and box within it."""
    cumulative_sales = "sum(sure_sales) OVER (PARTITION BY row_id ORDER BY farthest)"
    radius_bound = f"least(reach, IF(so_far >= {rule.count}, farthest + {TIE_TOLERANCE_METRES}D, NULL))"
    aggregations = {"nearest": "min", "farthest": "max", "sure_sales": "sum"}
    return (
        probes.withColumn("so_far", F.expr(cumulative_sales))
        .withColumn("reach", F.expr(f"min({radius_bound}) OVER (PARTITION BY row_id)"))
        .filter("nearest <= reach")
        .groupBy(*_PROBE_COLUMNS, "reach")
        .agg(
            *(
                F.expr(f"{agg_func}({column}) AS {column}")
                for column, agg_func in aggregations.items()
            )
        )
    )
