"""Spark session setup, with helpers for running concurrent actions and creating small DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

K = TypeVar("K")
T = TypeVar("T")

# These settings improve performance and do not affect results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``conf`` and ``spark-submit`` options override the recommended settings."""
    requested_conf = (
        SparkConf().setAppName("homemarket").setAll(list((conf or {}).items()))
    )
    if master:
        requested_conf.setMaster(master)
    active_conf = SparkContext.getOrCreate(requested_conf).getConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_CONF.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with_job_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, with_job_settings(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a folder listing. Uses Arrow so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
