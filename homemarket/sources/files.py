"""Utilities for file metadata and small control files on any Spark-supported file system.

This module lists folders, reads header lines and stores run reports; it does not process data records.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def compute_content_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of the DataFrame's contents that is independent of row order."""
    count, digest = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(38)))"
    ).first()
    return f"{count} rows with the digest {digest}"


@dataclass(frozen=True)
class ParquetFooter:
    rows: int
    row_groups: int


@dataclass(frozen=True)
class Location:
    """A path on the session's Hadoop file systems (local, HDFS or an object store)."""

    spark: SparkSession
    path: str

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded file URI, as reported by Spark."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.resolve()
        return fs.isDirectory(path)

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def entries(self) -> Iterator[str]:
        """Iterate over this folder's entry names in arbitrary order, excluding hidden entries that Spark skips."""
        fs, path = self.resolve()
        names = (
            status.getPath().getName()
            for status in (fs.listStatus(path) if fs.exists(path) else ())
        )
        return (name for name in names if not name.startswith(("_", ".")))

    def names(self) -> list[str]:
        return sorted(self.entries())

    def version(self) -> str:
        """Return a fingerprint of a file's size and mtime, or of the path, size and mtime of every file in a folder."""
        fs, path = self.resolve()
        status = fs.getFileStatus(path)
        if status.isFile():
            return f"{status.getLen()} bytes at {status.getModificationTime()}"
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return compute_content_fingerprint(
            files_df.select("path", "length", "modificationTime")
        )

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self.resolve()
        _, target_path = target.resolve()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        if not fs.rename(path, target_path):
            raise OSError(f"could not move {self} to {target}")

    def first_line(self, encoding: str = "UTF-8") -> str | None:
        """Return the first non-empty line, or None if there is none."""
        fs, path = self.resolve()
        jvm = self.spark._jvm
        decoder = getattr(jvm, "java.io.InputStreamReader")(fs.open(path), encoding)
        with closing(getattr(jvm, "java.io.BufferedReader")(decoder)) as reader:
            return next((line for line in iter(reader.readLine, None) if line), None)

    def parquet_footer(self) -> ParquetFooter:
        fs, path = self.resolve()
        jvm = self.spark._jvm
        file = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
            path, fs.getConf()
        )
        options = (
            getattr(jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(fs.getConf())
            .build()
        )
        with closing(
            getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                file, options
            )
        ) as reader:
            return ParquetFooter(reader.getRecordCount(), len(reader.getRowGroups()))

    def read_json(self) -> Any:
        return json.loads(self.first_line() or "null")

    def write_json(self, value: Any) -> None:
        fs, path = self.resolve()
        with closing(fs.create(path, True)) as stream:
            stream.write((json.dumps(value, default=str) + "\n").encode())


class CommitLog:
    """A folder of sequentially numbered JSON entries, where the latest entry holds the current state.

    Each entry is written to a temporary file and then renamed, so an interrupted write leaves the log unchanged.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def latest(self) -> dict | None:
        names = self._folder.names()
        return (self._folder / names[-1]).read_json() if names else None

    def append(self, entry: dict) -> None:
        names = self._folder.names()
        next_version = int(names[-1].removesuffix(".json")) + 1 if names else 1
        temp_file = self._folder / f"_{uuid.uuid4().hex}"
        temp_file.write_json(entry)
        temp_file.move_to(self._folder / f"{next_version:08d}.json")
