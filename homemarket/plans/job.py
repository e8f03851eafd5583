"""Shared job utilities: output directories, reports and resumable multi-stage runs."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from homemarket.functions import Expression, as_column
from homemarket.operators.tables import sort_by_keys
from homemarket.sources.csv import write_csv
from homemarket.sources.datasets import FileFormat, load_dataset, save_dataset
from homemarket.sources.files import CommitLog, Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output datasets, keyed by directory name, and its report, which is also saved as ``report.json``."""

    datasets: Mapping[str, DataFrame]
    report: dict[str, Any]


@dataclass(frozen=True)
class JobOutput:
    """Writes a job's datasets and report to its output directory."""

    spark: SparkSession
    path: str
    file_format: FileFormat = "parquet"

    def _at(self, name: str) -> Location:
        return Location(self.spark, self.path) / name

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and return a DataFrame backed by the saved files."""
        return save_dataset(df, str(self._at(name)), self.file_format)

    def publish(
        self, name: str, summary_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Overwrite a summary as Parquet, and export it to ``{name}.csv``, sorted with a header, for external tools."""
        saved_df = save_dataset(summary_df, str(self._at(name)))
        write_csv(sort_by_keys(saved_df, keys), str(self._at(f"{name}.csv")))
        return saved_df

    def finish(
        self, datasets: Mapping[str, DataFrame], report: dict[str, Any]
    ) -> JobResult:
        self._at("report.json").write_json(report)
        log.info(
            "Wrote %s to %s: %s",
            ", ".join(datasets),
            self.path,
            json.dumps(report, default=str),
        )
        return JobResult(datasets, report)


def to_report_dict(df: DataFrame) -> dict[str, dict[str, Any]]:
    """Collect a DataFrame with one row per column, flag or dataset into a dict keyed by its first column."""
    _, *value_columns = df.columns
    return {key: dict(zip(value_columns, values)) for key, *values in df.collect()}


class ObservedMetrics:
    """Aggregate metrics collected during a write, which avoids a second scan for the report.

    ``measures`` maps names to aggregate expressions and may be nested.
    """

    def __init__(self, measures: Mapping[str, Expression | Mapping]):
        self._measures = measures
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        agg_exprs = []
        _map_leaves(self._measures, agg_exprs.append)
        return df.observe(
            self._observation,
            *(as_column(expr).alias(str(i)) for i, expr in enumerate(agg_exprs)),
        )

    def result(self) -> dict[str, Any]:
        """Return the metric values, nested like ``measures``. Blocks until the observed DataFrame is written."""
        values = iter(
            sorted(self._observation.get.items(), key=lambda item: int(item[0]))
        )
        return _map_leaves(self._measures, lambda _: next(values)[1])


def _map_leaves(tree: Mapping, func: Callable) -> dict:
    return {
        key: _map_leaves(node, func) if isinstance(node, Mapping) else func(node)
        for key, node in tree.items()
    }


class StageRunner:
    """Runs jobs sequentially under one output directory, skipping stages that an earlier run completed.

    A stage is complete only if its commit log records it with the same inputs and the same upstream run ID.
    A partially written stage is therefore rerun, and rerunning a stage reruns all downstream stages.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._root = Location(spark, output)
        self._previous_run: str | None = None
        self.reports: dict[str, dict[str, Any]] = {}
        self.skipped: list[str] = []

    def run(
        self, stage: str, job: Callable[[str], JobResult], inputs: Any = None
    ) -> JobResult:
        """Run ``job`` with the stage's output path, unless the stage is already complete.

        ``inputs`` is a JSON-serializable description of what the job reads besides upstream stages.
        """
        commit_log = CommitLog(self._root / "journal" / stage)
        depends_on = json.dumps([self._previous_run, inputs], sort_keys=True)
        entry = commit_log.latest()
        is_complete = entry is not None and entry.get("depends_on") == depends_on
        if is_complete and all(
            (self._root / stage / name).exists() for name in entry["datasets"]
        ):
            log.info("The stage %s is already finished", stage)
            self.skipped.append(stage)
            datasets = {
                name: load_dataset(self._root.spark, str(self._root / stage / name))
                for name in entry["datasets"]
            }
            result = JobResult(datasets, entry["report"])
        else:
            if entry is not None:
                commit_log.append({})
            result = job(str(self._root / stage))
            entry = {
                "run": uuid.uuid4().hex,
                "depends_on": depends_on,
                "datasets": list(result.datasets),
                "report": result.report,
            }
            commit_log.append(entry)
        self._previous_run = entry["run"]
        self.reports[stage] = result.report
        return result

    def finish(self, last_result: JobResult) -> JobResult:
        """Write a combined report of all stages and their row counts, and return it with the last stage's datasets."""
        row_counts = {stage: report["rows"] for stage, report in self.reports.items()}
        report = {"rows": row_counts, "skipped": self.skipped, "stages": self.reports}
        return JobOutput(self._root.spark, str(self._root)).finish(
            last_result.datasets, report
        )
