"""Scratch storage that is shared by all executors and survives executor loss.

Data is stored under ``spark.checkpoint.dir``. If that setting is missing, only local sessions fall back to a
temporary folder.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from homemarket.sources.files import Location

_checkpoint_folder_lock = threading.Lock()
_temporary_folders: ContextVar[list[Location] | None] = ContextVar(
    "temporary_folders", default=None
)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the SparkContext if needed."""
    sc = spark.sparkContext
    with _checkpoint_folder_lock:
        current_folder = sc.getCheckpointDir()
        folder = (
            spark.conf.get("spark.checkpoint.dir", None)
            or current_folder
            or _get_local_fallback_folder(sc.master)
        )
        if (
            current_folder is None
            or urlparse(folder).path.rstrip("/") not in current_folder
        ):
            sc.setCheckpointDir(folder)
    return folder


def _get_local_fallback_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="homemarket-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for the outputs of one run."""
    folder = (
        Location(spark, ensure_checkpoint_folder(spark))
        / "homemarket"
        / f"{prefix}-{uuid.uuid4().hex}"
    )
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    return str(folder)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete only the scratch folders created within this context. Also works as a decorator.

    Write results elsewhere before exiting, since a DataFrame may still read from scratch storage.
    """
    tracked_folders: list[Location] = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in tracked_folders:
            _delete_folder(folder)


def _delete_folder(folder: Location) -> None:
    fs, path = folder.resolve()
    fs.delete(path, True)


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    ensure_checkpoint_folder(table.sparkSession)
    return table.checkpoint()


def materialize(table: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so later reads get column pruning and accurate size statistics."""
    return ScratchTable().replace(table)


class ScratchTable:
    """An intermediate table for iterative jobs. Each version is deleted as soon as the next one is written."""

    def __init__(self):
        self._folder: Location | None = None

    def replace(self, table: DataFrame) -> DataFrame:
        """Write a new version, which may depend on the previous one, and return a DataFrame that reads it."""
        spark = table.sparkSession
        previous_folder, self._folder = self._folder, Location(
            spark, scratch_folder(spark, "table")
        )
        table.write.parquet(str(self._folder))
        if previous_folder is not None:
            _delete_folder(previous_folder)
        return spark.read.schema(table.schema).parquet(str(self._folder))
