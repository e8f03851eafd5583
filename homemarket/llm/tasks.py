"""Run vectorized Python functions in Spark tasks, slicing Arrow batches to bound worker memory."""

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from homemarket.llm.arrays import run_start_mask
from homemarket.sources.files import Location
from homemarket.sources.scratch import ensure_checkpoint_folder

# Target slice size. Intermediate arrays take about 20x the size of the input text. Rows are never split.
SLICE_BYTES = 2 << 20

_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_ship_lock = threading.Lock()
_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library through the shared checkpoint folder so executors can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to or not _LIBRARY_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(_LIBRARY_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_LIBRARY_DIR.parent))
        zip_name = f"{_LIBRARY_DIR.name}-{sc.applicationId}-{hashlib.sha256(buffer.getvalue()).hexdigest()[:8]}.zip"
        fs, path = (
            Location(spark, ensure_checkpoint_folder(spark)) / zip_name
        ).resolve()
        with closing(fs.create(path, True)) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(fs.makeQualified(path).toString())
        _shipped_to.add(sc)


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in the column with U+FFFD. Parquet accepts them, but Arrow rejects them."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def _slice_by_bytes(columns: Iterable[pa.Array]) -> Iterator[slice]:
    end_offsets = np.cumsum(sum(map(_row_bytes, columns)))
    boundaries = np.flatnonzero(run_start_mask(end_offsets // SLICE_BYTES))[1:]
    return (
        slice(start, end) for start, end in pairwise([0, *boundaries, len(end_offsets)])
    )


def sliced_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_ddl: str
) -> Callable[..., Column]:
    """Wrap ``func``, which maps Arrow arrays to an array of the same length, in a UDF that runs slice by slice.

    Each slice's result is yielded immediately, since the output can be several times larger than the input text.
    """
    ship_library(spark)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_to_slices(columns: Sequence[pa.Array]) -> Iterator[pa.Array]:
        for row_slice in _slice_by_bytes(columns):
            yield func(*(column[row_slice] for column in columns)).cast(arrow_type)

    def single_column_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (result for column in batches for result in apply_to_slices([column]))

    def multi_column_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return (result for columns in batches for result in apply_to_slices(columns))

    def apply_udf(*args: Column | str) -> Column:
        udf = F.arrow_udf(
            single_column_udf if len(args) == 1 else multi_column_udf, result_type
        )
        # Mark the UDF nondeterministic so Spark doesn't inline it into filters and evaluate it twice.
        return udf.asNondeterministic()(*args)

    return apply_udf


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It must return its output rows as a dict of columns."""
    return flat_map_slices(df, lambda batch: [func(batch)], result_ddl)


def flat_map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], result_ddl: str
) -> DataFrame:
    """Like :func:`map_slices`, but ``func`` can yield a large result as multiple batches."""
    ship_library(df.sparkSession)
    schema = arrow_schema(result_ddl)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch.columns):
                yield from (
                    pa.RecordBatch.from_pydict(columns, schema)
                    for columns in func(batch[row_slice])
                )

    return df.mapInArrow(apply_to_slices, result_ddl)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
