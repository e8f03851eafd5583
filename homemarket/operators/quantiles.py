"""Exact quantiles of series that are too large to sort in a single task.

A histogram identifies the value ranges that contain the target ranks. Only the values in those ranges are kept and
binned again, until each range is a single value. Every step is a ``groupBy`` with partial aggregation; window functions
run over histogram bins, never over input rows. The input is scanned twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.operators.sizing import join_lookup
from homemarket.settings import MAX_GROUP_ROWS
from homemarket.sources.scratch import ScratchTable

_BINS = 1024

# The initial histogram uses log-scale bins, each about 0.1% wider than the last, so it needs no bounds up front.
LOGARITHMIC_BIN = f"floor(signum(value) * log1p(abs(value)) * {_BINS})"
_LINEAR_BIN = f"floor((value - low) / (high - low) * {_BINS})"


def interpolate(position: str, lower: str, upper: str) -> str:
    """Return SQL that linearly interpolates between the sorted values on either side of a fractional position."""
    weighted = f"(ceil({position}) - {position}) * {lower} + ({position} - floor({position})) * {upper}"
    return f"IF({lower} = {upper}, {lower}, {weighted})"


def series_quantiles(values: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return one row per ``series`` with a ``quantiles`` array computed from ``value``, which must be finite."""
    max_rows = MAX_GROUP_ROWS.of(values.sparkSession)
    positions = [f"({probability!r}D * (total - 1))" for probability in probabilities]
    ranks = [
        f"{round_fn}({pos})" for pos in positions for round_fn in ("floor", "ceil")
    ]
    has_target_rank = " OR ".join(_contains_rank_sql(rank) for rank in ranks)

    ranges = _build_initial_ranges(values).filter(has_target_rank)
    candidates = values.withColumn("weight", F.lit(1))
    ranges_scratch = ScratchTable()
    values_scratch = ScratchTable()
    while True:
        ranges = ranges_scratch.replace(ranges)
        ((max_range_size,),) = ranges.selectExpr(
            "max(IF(low < high, size, 0))"
        ).collect()
        if not max_range_size:
            break
        range_values = (
            join_lookup(candidates, ranges.filter("low < high"), ["series"], "inner")
            .filter("value BETWEEN low AND high")
            .groupBy(*ranges.columns, "value")
            .agg(F.expr("sum(weight) AS weight"))
        )
        if max_range_size > max_rows:
            range_values = values_scratch.replace(range_values)
        ranges = ranges.filter("low = high").unionByName(
            _refine_ranges(range_values, max_rows).filter(has_target_rank)
        )
        if max_range_size <= max_rows:
            break
        candidates = range_values.select("series", "value", "weight")

    def value_at_rank(rank: str) -> str:
        return f"max(IF({_contains_rank_sql(rank)}, low, NULL))"

    quantiles = (
        interpolate(pos, value_at_rank(f"floor({pos})"), value_at_rank(f"ceil({pos})"))
        for pos in positions
    )
    return (
        ranges.groupBy("series", "total")
        .agg(F.expr(f"array({', '.join(quantiles)}) AS quantiles"))
        .drop("total")
    )


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} >= below AND {rank} < below + size)"


def _build_initial_ranges(values: DataFrame) -> DataFrame:
    """Bin each series into log-scale ranges from ``low`` to ``high``.

    ``size`` counts the values in the range, ``below`` those in lower ranges and ``total`` those in the series.
    """
    return (
        values.groupBy("series", F.expr(LOGARITHMIC_BIN))
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("count(*) AS size"),
        )
        .selectExpr(
            "series",
            "low",
            "high",
            "size",
            "sum(size) OVER (PARTITION BY series ORDER BY low) - size AS below",
            "sum(size) OVER (PARTITION BY series) AS total",
        )
    )


def _refine_ranges(range_values: DataFrame, max_rows: int) -> DataFrame:
    """Split each range into equal-width bins, or into its distinct values if its size is at most ``max_rows``."""
    return (
        range_values.groupBy(
            "series",
            "below",
            "total",
            F.expr(f"IF(size <= {max_rows}, value, {_LINEAR_BIN})"),
        )
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(weight) AS size"),
        )
        .selectExpr(
            "series",
            "low",
            "high",
            "size",
            "below + sum(size) OVER (PARTITION BY series, below ORDER BY low) - size AS below",
            "total",
        )
    )
