"""Classify captured URLs against a blocklist as of their fetch time, using only built-in Spark functions.

Each entry has a ``pattern``, an ``action``, a ``category`` and an ``effective_at`` timestamp. A pattern is a host with
an optional path, and also matches subdomains and subpaths. An entry is valid until the next entry for the same pattern.
The actions are ``block`` and ``allow``; any other action, such as ``remove``, only expires the previous entry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homemarket.functions import as_instant
from homemarket.operators.sizing import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)
from homemarket.settings import MAX_GROUP_ROWS
from homemarket.sources.scratch import materialize

# Each pattern's history is partitioned into 30-day periods so that no single task has to sort all of it.
_PERIOD_MICROS = 30 * 86_400 * 1_000_000

# Group 1 is the host and group 2 is the path. The scheme, user info, port, query and fragment are not captured.
_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#]*?)?\s*(?:[?#]|\z)"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and path. A missing host is null, and empty path segments are removed."""
    normalized = F.replace(F.lower(url), F.lit("\\"), F.lit("/"))
    host = F.regexp_replace(
        F.regexp_extract(normalized, _URL_PATTERN, 1), r"^\*?\.+|\.+$", ""
    )
    path = F.regexp_replace(
        F.regexp_extract(normalized, _URL_PATTERN, 2), "/+(?=/|$)", ""
    )
    return F.nullif(host, F.lit("")).alias("host"), path.alias("path")


def _to_epoch_micros(time: Column) -> Column:
    """Convert to epoch microseconds, treating naive timestamps as UTC so the session time zone can't reorder them."""
    aware = time.try_cast("timestamp")
    naive_as_utc = as_instant(time.try_cast("timestamp_ntz"))
    return F.unix_micros(
        F.when(F.typeof(time) == "timestamp", aware).otherwise(naive_as_utc)
    )


def _period_index(micros: str) -> Column:
    return F.expr(f"({micros} - pmod({micros}, {_PERIOD_MICROS})) DIV {_PERIOD_MICROS}")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each ``pattern``, ``action`` and ``category`` with its validity interval ``[valid_from, valid_to)``.

    Times are epoch microseconds, and ``valid_to`` is null for current entries. Ties on pattern and timestamp are
    broken by action (block, then allow, then remove) and then by the category that sorts last.
    Entries without a host or a timestamp are dropped.
    """
    host, path = parse_host_and_path(entries["pattern"])
    priority = (
        "CASE lower(trim(action)) WHEN 'block' THEN 2 WHEN 'allow' THEN 1 ELSE 0 END"
    )
    changes = materialize(
        entries.select(
            F.concat(host, path).alias("pattern"),
            _to_epoch_micros(entries["effective_at"]).alias("valid_from"),
            F.expr(
                f"struct({priority} AS strength, CAST(category AS string) AS category) AS ruling"
            ),
        )
        .dropna(subset=["pattern", "valid_from"])
        .groupBy("pattern", _period_index("valid_from").alias("period"), "valid_from")
        .agg(F.max("ruling").alias("ruling"))
    )
    next_periods = changes.groupBy("pattern", "period").agg(
        F.expr(
            "lead(min(valid_from)) OVER (PARTITION BY pattern ORDER BY period) AS later"
        )
    )
    period_window = Window.partitionBy("pattern", "period").orderBy("valid_from")
    return (
        changes.join(next_periods, ["pattern", "period"])
        .withColumn(
            "valid_to", F.coalesce(F.lead("valid_from").over(period_window), "later")
        )
        .filter("ruling.strength > 0")
        .withColumn("action", F.expr("IF(ruling.strength = 2, 'block', 'allow')"))
        .select("pattern", "action", "ruling.category", "valid_from", "valid_to")
    )


def _candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each distinct fetch with every ``pattern`` matching its URL, up to the list's max host and path depth."""
    patterns = checkpoint_and_measure(intervals.select("pattern").distinct())
    max_labels, max_segments = patterns.table.selectExpr(
        "nvl(max(size(split(substring_index(pattern, '/', 1), '[.]'))), 1)",
        "nvl(max(size(split(pattern, '/'))), 1)",
    ).first()
    host_suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    path_prefixes = F.array_distinct(
        F.array(
            *(F.substring_index("path", "/", n) for n in range(1, max_segments + 1))
        )
    )
    candidates = (
        fetches.dropna()
        .withColumn("listed_host", F.explode(host_suffixes))
        .withColumn("listed_path", F.explode(path_prefixes))
        .select(
            *fetches.columns, F.concat("listed_host", "listed_path").alias("pattern")
        )
    )
    probes = join_lookup(candidates, patterns, ["pattern"], "inner").distinct()
    return materialize(probes.withColumn("period", _period_index("time")))


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to the ``entry`` valid for its pattern at its timestamp, dropping unmatched rows.

    Probes and intervals are unioned and sorted by time within each pattern and period. Skewed periods, with more
    than one task's share of the probes, are salted, and their intervals are replicated to every salt.
    """
    spark = probes.sparkSession
    rows_per_partition = (
        probes.count() // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    )
    limit = min(rows_per_partition, MAX_GROUP_ROWS.of(spark))
    periods = checkpoint_and_measure(
        probes.groupBy("pattern", "period").agg(
            F.expr(f"ceil(count(*) / {limit}) AS salts")
        )
    )
    salted = join_lookup(probes, periods, ["pattern", "period"]).withColumn(
        "salt", F.expr("pmod(xxhash64(host, path, time), salts)")
    )
    window = Window.partitionBy("pattern", "period", "salt").orderBy(
        "time", F.col("host").asc_nulls_first()
    )
    latest = F.last("entry", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted.unionByName(
            _replicate_per_period(intervals, periods), allowMissingColumns=True
        )
        .withColumn("entry", latest)
        .filter(
            "host IS NOT NULL AND entry IS NOT NULL AND coalesce(time < entry.valid_to, true)"
        )
    )


def _replicate_per_period(intervals: DataFrame, periods: MeasuredTable) -> DataFrame:
    overlaps = F.col("period").between(
        _period_index("valid_from"), F.coalesce(_period_index("valid_to"), "period")
    )
    return (
        join_lookup(intervals, periods, ["pattern"], "inner")
        .filter(overlaps)
        .select(
            *("pattern", "period"),
            F.col("valid_from").alias("time"),
            F.struct(*intervals.columns).alias("entry"),
            F.expr("explode(sequence(0L, salts - 1)) AS salt"),
        )
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` against the ``entries`` valid at ``fetched_at``, keeping all rows and columns.

    Adds or replaces ``verdict``, ``kept`` (true unless blocked) and the matched entry's ``pattern``, ``category``,
    ``listed_from`` and ``listed_to``. The verdict is ``block`` or ``allow`` from the most specific match (longest
    host, then longest path), ``unlisted`` if nothing matches, and ``unknown`` if the URL has no host or the timestamp
    is null. An entry's start time is inclusive. Duplicate rows are preserved.
    """
    fetch_keys = ["host", "path", "time"]
    parsed = captures.select(
        F.struct("*").alias("capture"),
        *parse_host_and_path(captures["url"]),
        _to_epoch_micros(captures["fetched_at"]).alias("time"),
    )
    intervals = materialize(validity_intervals(entries))
    specificity = "struct(length(substring_index(pattern, '/', 1)), length(pattern))"
    best_matches = (
        _as_of_join(
            _candidate_patterns(parsed.select(fetch_keys), intervals), intervals
        )
        .groupBy(fetch_keys)
        .agg(F.expr(f"max_by(entry, {specificity}) AS entry"))
    )
    added_cols = {
        "verdict": "IF(host IS NULL OR time IS NULL, 'unknown', coalesce(entry.action, 'unlisted'))",
        "kept": "NOT entry.action <=> 'block'",
        "pattern": "entry.pattern",
        "category": "entry.category",
        "listed_from": "timestamp_micros(entry.valid_from)",
        "listed_to": "timestamp_micros(entry.valid_to)",
    }
    input_cols = [
        F.col("capture")[name].alias(name)
        for name in captures.columns
        if name.lower() not in added_cols
    ]
    joined = join_lookup(parsed, checkpoint_and_measure(best_matches), fetch_keys)
    return joined.select(
        *input_cols, *(F.expr(expr).alias(name) for name, expr in added_cols.items())
    )
