"""Size thresholds for choosing between an operator's simple and distributed implementations.

Each is a regular Spark configuration property and can be set with ``--conf`` or ``spark.conf.set``.
None of them affects results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

_MEGABYTE = 1 << 20


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS = Setting("spark.homemarket.maxGroupRows", 200_000)

# Lookup tables whose measured size exceeds this are shuffled instead of broadcast.
MAX_BROADCAST_BYTES = Setting("spark.homemarket.maxBroadcastBytes", 64 * _MEGABYTE)

# The skew detection pass is skipped when no input exceeds this size or has more than MAX_GROUP_ROWS rows.
SMALL_INPUT_BYTES = Setting("spark.homemarket.smallInputBytes", 16 * _MEGABYTE)

# Archived exports larger than this are restored as multiple CSV part files, since each is read by a single task.
EXPORT_PART_BYTES = Setting("spark.homemarket.exportPartBytes", 32 * _MEGABYTE)
