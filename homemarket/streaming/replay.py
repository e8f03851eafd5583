"""Replay historical exports through a streaming job in chronological order."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homemarket.functions import as_instant
from homemarket.operators.tables import union_by_name
from homemarket.session import run_concurrently
from homemarket.sources.files import Location
from homemarket.sources.scratch import scratch_folder, temporary_scratch
from homemarket.streaming.job import finish, read_record_stream

NUM_DELIVERIES = 3


@temporary_scratch()
def replay(
    start: Callable[..., Iterable[StreamingQuery]],
    *tables: DataFrame,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Run a job with one input stream per table, split into ``deliveries`` batches of complete exports.

    The job restarts from its checkpoint for each delivery, as it would under a scheduler.
    """
    spark = tables[0].sparkSession
    root = Location(spark, scratch_folder(spark, "replay"))
    export_ts = F.unix_seconds(as_instant("exported_at"))
    export_times_df = union_by_name(df.select("exported_at") for df in tables)
    ((min_ts, max_ts),) = export_times_df.agg(
        F.min(export_ts), F.max(export_ts)
    ).collect()

    def stage_input(index: int) -> DataFrame:
        df = tables[index]
        input_folder = root / f"inbox-{index}"
        if min_ts is None:
            df.write.parquet(str(input_folder))
        else:
            delivery = F.floor(
                (export_ts - min_ts) * deliveries / (max_ts - min_ts + 1)
            )
            df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
                str(root / f"staged-{index}")
            )
            input_folder.make_folder()
        return read_record_stream(spark, str(input_folder), df.schema)

    streams = run_concurrently(
        spark, {index: partial(stage_input, index) for index in range(len(tables))}
    )
    for delivery in range(deliveries):
        for index in streams:
            staging_folder = root / f"staged-{index}" / f"delivery={delivery}"
            if staging_folder.exists():
                staging_folder.move_to(root / f"inbox-{index}" / f"delivery-{delivery}")
        finish(start(*streams.values()))
