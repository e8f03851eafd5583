"""Parquet tables whose writes can be safely interrupted and retried."""

import re
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homemarket.functions import Expression, as_column
from homemarket.sources.files import CommitLog, Location


class SnapshotTable:
    """A table that writes partitions to a new folder, then commits them atomically with a commit log entry.

    Overwriting partitions in place would lose data if a merge failed between deleting the old files and moving in
    the new ones. With the log, readers always see a consistent snapshot. Concurrent writers are not supported.
    ``notes`` holds metadata that is committed with the data and tells the next run what has been applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._journal = CommitLog(self._root / "journal")
        self._state = self._journal.latest() or {
            "partitions": {},
            "fields": [],
            "notes": {},
        }

    @property
    def exists(self) -> bool:
        return bool(self._state["fields"])

    @property
    def notes(self) -> dict[str, Any]:
        return dict(self._state["notes"])

    @property
    def folders(self) -> dict[str, str]:
        """The folder of each current partition. Other folders under ``data`` are unreferenced and can be deleted."""
        return {
            name: str(self._root / folder)
            for name, folder in self._state["partitions"].items()
        }

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the given partitions (default: all). Columns added after a partition was written are read as null."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been stored at {self._root}")
        folders = self.folders
        names = (
            folders
            if partitions is None
            else [name for name in map(str, partitions) if name in folders]
        )
        schema = StructType.fromJson({"fields": self._state["fields"]})
        return self._root.spark.read.schema(schema).parquet(
            *(folders[name] for name in names)
        )

    def replace(
        self,
        df: DataFrame,
        partition_expr: Expression = "'all'",
        replaced: Iterable[Any] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the ``replaced`` partitions (default: all) with ``df``, leaving other partitions unchanged.

        ``partition_expr`` computes each row's partition value, which must be a number or a path-safe string.
        """
        version = f"data/{uuid.uuid4().hex}"
        df.withColumn("part", as_column(partition_expr)).write.partitionBy(
            "part"
        ).parquet(str(self._root / version))
        written = {
            name.removeprefix("part="): f"{version}/{name}"
            for name in (self._root / version).names()
        }

        current = self._state["partitions"]
        to_replace = set(current if replaced is None else map(str, replaced))
        if conflicts := (written.keys() & current.keys()) - to_replace:
            raise ValueError(
                f"rows fall into partitions that were not to be replaced: {sorted(conflicts)}"
            )
        fields = {
            field["name"]: field
            for field in [*self._state["fields"], *df.schema.jsonValue()["fields"]]
        }
        state = {
            "partitions": {
                name: folder
                for name, folder in current.items()
                if name not in to_replace
            }
            | written,
            "fields": list(fields.values()),
            "notes": self.notes | dict(notes or {}),
        }
        self._journal.append(state)
        self._state = state


class BatchTable:
    """An append-only table with one folder per batch. Rewriting a batch overwrites it, so retries are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    def _folder(self, batch_id: str | int) -> str:
        if not re.fullmatch(r"[\w-]+", str(batch_id)):
            raise ValueError(
                f"a batch must be named with letters, digits, '_' and '-', not {batch_id!r}"
            )
        return str(self._root / f"batch={batch_id}")

    def append(self, df: DataFrame, batch_id: str | int) -> DataFrame:
        """Write a batch and return a DataFrame that reads it."""
        df.write.mode("overwrite").parquet(self._folder(batch_id))
        return self.read(df.schema, [batch_id])

    def read(
        self, schema: StructType | str, batch_ids: Iterable[str | int] | None = None
    ) -> DataFrame:
        """Read the given batches (default: all) with ``schema``. The result is empty if nothing has been written."""
        if batch_ids is None:
            batch_ids = [name.removeprefix("batch=") for name in self._root.names()]
        return self._root.spark.read.schema(schema).parquet(
            *map(self._folder, batch_ids)
        )
