"""Base class and shared helpers for streaming jobs."""

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from homemarket.sources.scratch import temporary_scratch
from homemarket.sources.warehouse import RECORD_SCHEMA

_session_conf_lock = threading.Lock()


def read_record_stream(
    spark: SparkSession, input_path: str, schema: StructType | str = RECORD_SCHEMA
) -> DataFrame:
    """Stream Parquet files from a folder. A multi-file export must be moved in as a single subfolder."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_path)
    )


def finish(queries: Iterable[StreamingQuery]) -> None:
    """Wait for the queries to process all available data and terminate. If one fails, stop them all."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamingJob:
    spark: SparkSession
    path: str
    every: str | None = None

    def _at(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query, setting streaming defaults only during startup, when the query copies the session config.

        No-data micro-batches are disabled because no job waits for a watermark to emit rows, so state eviction can
        wait for the next batch with data. State partitions are never coalesced, so their count should match the
        cluster's parallelism.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        defaults = {
            "spark.sql.streaming.noDataMicroBatches.enabled": False,
            "spark.sql.shuffle.partitions": self.spark.sparkContext.defaultParallelism,
        }
        with _session_conf_lock:
            unset_keys = [
                key for key in defaults if self.spark.conf.get(key, None) is None
            ]
            for key in unset_keys:
                self.spark.conf.set(key, defaults[key])
            try:
                return (
                    writer.option("checkpointLocation", self._at(f"progress/{name}"))
                    .trigger(**trigger)
                    .start()
                )
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)

    def _append(self, df: DataFrame, table_name: str) -> StreamingQuery:
        """Append to a Parquet table using Spark's file sink, whose metadata log guarantees exactly-once output."""
        return self._start(
            df.writeStream.format("parquet").option("path", self._at(table_name)),
            table_name,
        )

    def _for_each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], Any], name: str
    ) -> StreamingQuery:
        """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(
                temporary_scratch()(write_batch)
            ),
            name,
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self._at(table_name))
