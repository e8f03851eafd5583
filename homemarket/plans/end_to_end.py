"""End-to-end pipelines from raw files. A rerun with the same output folder resumes after the last completed stage."""

from collections.abc import Sequence

from homemarket.plans.clean import clean
from homemarket.plans.enrich import enrich_rates
from homemarket.plans.features import features
from homemarket.plans.ingest import ingest
from homemarket.plans.job import JobResult, StageRunner
from homemarket.plans.market_summary import publish_market_summary
from homemarket.plans.outliers import outliers
from homemarket.plans.profile import profile
from homemarket.schema import DATASETS, LISTING, SOLD
from homemarket.sources.exports import ExportFolder
from homemarket.sources.files import Location


def _run_ingest_stage(
    runner: StageRunner,
    folder: ExportFolder,
    months: Sequence[str],
    datasets: Sequence[str],
) -> JobResult:
    file_versions = {
        file.name: (folder.location / file.name).version()
        for file in folder.choose(months)
        if file.dataset in datasets
    }
    inputs = {
        "folder": folder.path,
        "encoding": folder.encoding,
        "months": list(months),
        "files": file_versions,
    }
    return runner.run(
        "combined", lambda output: ingest(folder, months, output, datasets), inputs
    )


def run_to_market_summary(
    folder: ExportFolder, months: Sequence[str], output: str
) -> JobResult:
    """Ingest, clean and aggregate monthly exports into the dashboard table."""
    spark = folder.spark
    runner = StageRunner(folder.spark, output)
    combined = _run_ingest_stage(runner, folder, months, DATASETS).datasets
    cleaned = runner.run("cleaned", lambda path: clean(spark, combined, path)).datasets
    return runner.finish(
        runner.run(
            "market",
            lambda path: publish_market_summary(
                spark, cleaned[LISTING], cleaned[SOLD], path
            ),
        )
    )


def run_to_filtered_sales(
    folder: ExportFolder, months: Sequence[str], boundaries: str, output: str
) -> JobResult:
    """Ingest and clean monthly exports, add features and remove outliers to produce analysis-ready sales."""
    spark = folder.spark
    runner = StageRunner(folder.spark, output)
    input_versions = {boundaries: Location(spark, boundaries).version()}
    combined = _run_ingest_stage(runner, folder, months, [SOLD]).datasets
    cleaned = runner.run("cleaned", lambda path: clean(spark, combined, path)).datasets
    with_features = runner.run(
        "features",
        lambda path: features(spark, cleaned[SOLD], boundaries, path),
        input_versions,
    ).datasets
    return runner.finish(
        runner.run("outliers", lambda path: outliers(spark, with_features[SOLD], path))
    )


def run_to_rate_enriched(
    folder: ExportFolder, months: Sequence[str], rate_file: str, output: str
) -> JobResult:
    """Ingest and profile monthly exports, then enrich the listings and sales with mortgage rates."""
    spark = folder.spark
    runner = StageRunner(folder.spark, output)
    input_versions = {rate_file: Location(spark, rate_file).version()}
    combined = _run_ingest_stage(runner, folder, months, DATASETS).datasets
    profiled = runner.run(
        "profiled", lambda path: profile(spark, combined, path)
    ).datasets
    residential = {dataset: profiled[dataset] for dataset in DATASETS}
    return runner.finish(
        runner.run(
            "enriched",
            lambda path: enrich_rates(spark, residential, rate_file, path),
            input_versions,
        )
    )
