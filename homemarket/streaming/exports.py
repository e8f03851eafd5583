"""Incrementally update the combined datasets by watching the export folder."""

from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from homemarket.plans.incremental import ExportStore
from homemarket.sources.exports import ExportFolder, month_of_file
from homemarket.streaming.job import StreamingJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class ExportWatcher(StreamingJob):
    """Ingests exports as they arrive. A replacement export overwrites the data for its month.

    A CSV stream requires a fixed schema, but headers change from month to month. The stream therefore contains only
    the paths of new files, and each batch of files is read using its own headers.
    """

    folder: ExportFolder = field(kw_only=True)

    @property
    def store(self) -> ExportStore:
        return ExportStore(self.folder, self._at("store"))

    def start(self) -> list[StreamingQuery]:
        # Moved files keep their original modification time, so raise maxFileAge to stop Spark from ignoring them.
        files_df = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(recursiveFileLookup=True, maxFileAge="36500d")
            .load(self.folder.path)
        )
        return [self._for_each_batch(files_df.select("path"), self._load, "arrivals")]

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load the batch's exports, identified by file name or, for multi-part exports, by parent folder name."""
        names_df = batch_df.selectExpr(
            "explode(slice(split(path, '/'), -2, 2)) AS file_name"
        )
        self.store.accept(
            unquote(name)
            for (name,) in names_df.filter(month_of_file() != "").distinct().collect()
        )
