"""Size checks for broadcasts and per-group computations, and the skew-aware joins that use them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from homemarket.functions import quoted
from homemarket.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, SMALL_INPUT_BYTES
from homemarket.sources.metadata import InputSource, get_input_sources
from homemarket.sources.scratch import checkpoint, materialize

_WORD_BYTES = 8
_MIN_ROWS_PER_TASK = 10_000
_MAX_SKETCH_PARTITIONS = 10_000

# A key outside the 10,000 most frequent has less than 0.01% of the rows, so it needs no salting.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS_PER_KEY = 4096


def has_small_inputs(table: DataFrame) -> bool:
    """Return whether every input of the table is known to be small.

    Parquet inputs are also checked by row count, since a small compressed file can hold any number of rows.
    """
    max_bytes = SMALL_INPUT_BYTES.of(table.sparkSession)
    max_rows = MAX_GROUP_ROWS.of(table.sparkSession)

    def is_small(source: InputSource) -> bool:
        if source.byte_count > max_bytes:
            return False
        footer = source.footer()
        return not source.is_parquet if footer is None else footer.rows <= max_rows

    return not table.isStreaming and all(map(is_small, get_input_sources(table)))


def ensure_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a single-input table before expensive per-row work, but only if most cores would otherwise be idle.

    A Parquet row group can't be split, and single-machine tools often write a whole table as one row group.
    """
    source, *other_sources = get_input_sources(table)
    if other_sources or (footer := source.footer()) is None:
        return table
    num_partitions = min(
        table.sparkSession.sparkContext.defaultParallelism,
        footer.rows // _MIN_ROWS_PER_TASK,
    )
    return (
        table.repartition(num_partitions)
        if num_partitions > 2 * footer.row_groups
        else table
    )


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a reused table, unless its inputs are small enough that recomputing is cheaper than writing."""
    return table if has_small_inputs(table) else materialize(table)


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count, since each task produces a sketch that must be shuffled and merged."""
    return df.coalesce(_MAX_SKETCH_PARTITIONS)


@dataclass(frozen=True)
class MeasuredTable:
    """A checkpointed table with its row count and estimated size in bytes."""

    table: DataFrame
    row_count: int
    byte_count: int

    @property
    def fits_broadcast(self) -> bool:
        return self.byte_count <= MAX_BROADCAST_BYTES.of(self.table.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return self.table.hint("broadcast" if self.fits_broadcast else "merge")


def checkpoint_and_measure(table: DataFrame) -> MeasuredTable:
    """Checkpoint the table, then count its rows and estimate its in-memory broadcast size."""
    checkpointed = checkpoint(table)
    row_bytes = " + ".join(
        str(_estimate_bytes(quoted(field.name), field.dataType))
        for field in checkpointed.schema
    )
    ((row_count, byte_count),) = checkpointed.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes}), 0)"
    ).collect()
    return MeasuredTable(checkpointed, row_count, byte_count)


def _estimate_bytes(expr: str, dtype: DataType, depth: int = 0) -> int | str:
    """Estimate a value's memory use as one word plus its contents. Return an int for fixed-width types, else SQL."""
    if isinstance(dtype, StringType | BinaryType):
        content_size = f"octet_length({expr})"
    elif isinstance(dtype, MapType):
        content_size = f"octet_length(to_json({expr}))"
    elif isinstance(dtype, StructType):
        field_sizes = [
            _estimate_bytes(f"{expr}.{quoted(field.name)}", field.dataType, depth)
            for field in dtype
        ]
        if all(isinstance(size, int) for size in field_sizes):
            return _WORD_BYTES + sum(field_sizes)
        content_size = " + ".join(map(str, field_sizes))
    elif isinstance(dtype, ArrayType):
        item_size = _estimate_bytes(f"item{depth}", dtype.elementType, depth + 1)
        sum_sql = f"aggregate({expr}, 0L, (sum{depth}, item{depth}) -> sum{depth} + {item_size})"
        content_size = (
            f"{item_size}L * array_size({expr})"
            if isinstance(item_size, int)
            else sum_sql
        )
    else:
        return _WORD_BYTES
    return f"{_WORD_BYTES} + coalesce({content_size}, 0L)"


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``group_rows`` of the groups that are too large for a single task."""
    group_sizes = df.groupBy(*keys).agg(F.expr("count(*) AS group_rows"))
    return group_sizes.filter(f"group_rows > {MAX_GROUP_ROWS.of(df.sparkSession)}")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MeasuredTable,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, handling skewed join keys.

    A small lookup is broadcast. Otherwise both sides are shuffled, with skewed keys salted and their lookup rows
    replicated for each salt. ``how`` can be any join type that drops unmatched lookup rows.
    """
    keys = list(keys)
    if isinstance(lookup, DataFrame):
        if has_small_inputs(df) and has_small_inputs(lookup):
            return df.join(lookup, keys, how)
        lookup = checkpoint_and_measure(lookup)
    if lookup.fits_broadcast or df.isStreaming:
        return df.join(lookup.for_join(), keys, how)
    return salted_join(df, lookup.table, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run the salted shuffle join of :func:`join_lookup`. Call it directly for a lookup known to be large.

    The list of skewed keys is bounded and always broadcast, since a shuffle join with it would itself be skewed.
    """
    max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    skewed_keys = (
        find_skewed_keys(df.dropna(subset=keys), keys)
        .orderBy(F.desc("group_rows"))
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            *keys,
            f"least(ceil(group_rows / {max_rows}), {_MAX_SALTS_PER_KEY}) AS _salts",
        )
    )
    salts_per_key = F.broadcast(checkpoint(skewed_keys))

    # Salt with a hash rather than a random number, so a retried task sends every row to the same partition.
    # Including the partition ID spreads out identical rows. Rows with a null key never match, so any salt will do.
    hashable_columns = ", ".join(
        quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_count = f"IF({has_null_key}, {_MAX_SALTS_PER_KEY}, coalesce(_salts, 1))"
    row_salt = F.expr(
        f"pmod(xxhash64(spark_partition_id(), {hashable_columns}), {salt_count})"
    )
    exploded_salts = F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    salted_df = (
        df.join(salts_per_key, keys, "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    salted_lookup = (
        lookup.join(salts_per_key, keys, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return salted_df.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
