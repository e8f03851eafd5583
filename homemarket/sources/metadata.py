"""Inspect a DataFrame's input metadata without running a Spark job."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from homemarket.sources.files import Location, ParquetFooter

# Above this many files, running a Spark job is faster than reading the footers sequentially.
_MAX_FOOTERS = 40


@dataclass(frozen=True)
class InputSource:
    """A single input (leaf node) of a DataFrame's logical plan."""

    spark: SparkSession
    scan: JavaObject

    @property
    def byte_count(self) -> int:
        """The size estimate Spark uses for join planning; a very large default if statistics are unavailable."""
        return self.scan.computeStats().sizeInBytes()

    @property
    def is_parquet(self) -> bool:
        return (
            self.scan.nodeName() == "LogicalRelation"
            and self.scan.relation().toString() == "parquet"
        )

    def footer(self) -> ParquetFooter | None:
        """Return the summed Parquet footer counts, or None if there are too many files or the source isn't Parquet."""
        if (
            not self.is_parquet
            or len(files := self.scan.relation().inputFiles()) > _MAX_FOOTERS
        ):
            return None
        footers = [
            Location.from_uri(self.spark, file).parquet_footer() for file in files
        ]
        return ParquetFooter(
            sum(footer.rows for footer in footers),
            sum(footer.row_groups for footer in footers),
        )


def get_input_sources(df: DataFrame) -> list[InputSource]:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return [InputSource(df.sparkSession, scans.apply(i)) for i in range(scans.size())]


def get_referenced_columns(df: DataFrame) -> list[str]:
    """Return the input columns referenced by the root operator of the logical plan, such as an aggregation."""
    references = df._jdf.queryExecution().analyzed().references().toSeq()
    return sorted({references.apply(i).name() for i in range(references.size())})
