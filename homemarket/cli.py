"""Command-line interface: ``python -m homemarket COMMAND ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from homemarket.plans import end_to_end
from homemarket.plans.clean import clean
from homemarket.plans.districts import match_districts
from homemarket.plans.enrich import enrich_rates
from homemarket.plans.features import features
from homemarket.plans.incremental import ExportStore
from homemarket.plans.ingest import ingest
from homemarket.plans.job import JobResult
from homemarket.plans.market_summary import publish_market_summary
from homemarket.plans.outliers import outliers
from homemarket.plans.profile import profile
from homemarket.plans.publish import publish_with_export_headers
from homemarket.plans.quarantine import quarantine
from homemarket.queries.catalog import QUERIES
from homemarket.schema import LISTING, SOLD
from homemarket.session import get_session
from homemarket.sources.datasets import FileFormat, load_dataset, save_dataset
from homemarket.sources.exports import ExportFolder, month_span
from homemarket.sources.scratch import temporary_scratch


def update_exports(
    folder: ExportFolder, months: Sequence[str], output: str
) -> JobResult:
    """Incrementally load new or replaced monthly exports into the store at ``output``."""
    return JobResult({}, {"loaded": ExportStore(folder, output).update(months)})


def run_query(
    spark: SparkSession,
    name: str,
    warehouse: str,
    output: str | None = None,
    file_format: FileFormat = "parquet",
) -> None:
    """Run a predefined query against the warehouse, and save the result or show its first rows."""
    result_df = QUERIES[name](spark, warehouse)
    if output is None:
        result_df.show(truncate=40)
    else:
        save_dataset(result_df, output, file_format)


def list_queries() -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {_docstring_summary(query)}")


COMMANDS: dict[str, Callable[..., JobResult | None]] = {
    "quarantine": quarantine,
    "ingest": ingest,
    "profile": profile,
    "enrich": enrich_rates,
    "clean": clean,
    "features": features,
    "match-districts": match_districts,
    "outliers": outliers,
    "market-summary": publish_market_summary,
    "run-to-market-summary": end_to_end.run_to_market_summary,
    "run-to-filtered-sales": end_to_end.run_to_filtered_sales,
    "run-to-rate-enriched": end_to_end.run_to_rate_enriched,
    "publish-csv": publish_with_export_headers,
    "update-exports": update_exports,
    "query": run_query,
    "queries": list_queries,
}

# Each parameter of a command's function maps to a CLI option, except those built by `_resolve_arguments`.
_CLI_OPTIONS = {
    "exports": {"help": "folder of monthly CSV exports"},
    "prefix": {"help": "what comes before Listing or Sold in the exports' names"},
    "single_line": {
        "action": "store_true",
        "help": "no CSV field holds a line break, so many tasks can share a file",
    },
    "months": {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "first and last month, as YYYYMM",
    },
    "datasets": {"nargs": "+", "choices": (LISTING, SOLD), "help": "datasets to load"},
    "listings": {"help": "listings, as Parquet or CSV"},
    "sales": {"help": "sales, as Parquet or CSV"},
    "rate_file": {"help": "weekly mortgage rates, as two-column CSV"},
    "boundaries": {
        "help": "school districts, as a GeoJSON file, a folder of them or a stored layer"
    },
    "refresh": {
        "action": "store_true",
        "help": "convert the boundaries again even if they seem unchanged",
    },
    "layer_store": {
        "help": "folder that keeps the converted boundaries for later runs"
    },
    "on_overlap": {
        "choices": ("all", "first"),
        "help": "keep a sale once per district, or with its first only",
    },
    "multiple": {
        "type": float,
        "help": "interquartile ranges between a quartile and its fence",
    },
    "accuracy": {
        "type": int,
        "help": "use approximate quartiles, within 1 / ACCURACY of their rank",
    },
    "name": {"choices": list(QUERIES), "metavar": "NAME", "help": "the query to run"},
    "warehouse": {"help": "folder of the warehouse's Parquet tables"},
    "output": {"help": "folder to write to"},
    "file_format": {
        "choices": ("parquet", "csv"),
        "help": "format of the datasets written",
    },
}
_COMPOSITE_PARAMS = {
    "spark": {},
    "folder": {"exports": True, "prefix": False, "single_line": False},
    "sources": {"listings": True, "sales": True, "single_line": False},
    "sales": {"sales": True, "single_line": False},
}


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="homemarket", description="Housing-market analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        summary = _docstring_summary(func)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for param in inspect.signature(func).parameters.values():
            options = _COMPOSITE_PARAMS.get(
                param.name, {param.name: param.default is param.empty}
            )
            for option, is_required in options.items():
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    required=is_required,
                    **_CLI_OPTIONS[option],
                )
    return parser


def _resolve_arguments(func: Callable, options: dict) -> dict:
    params = inspect.signature(func).parameters
    kwargs = dict(options)
    multiline = not kwargs.pop("single_line", False)
    for dataset in kwargs.keys() & {"listings", "sales"}:
        kwargs[dataset] = load_dataset(get_session(), kwargs[dataset], multiline)
    if "months" in params:
        kwargs["months"] = month_span(*kwargs["months"])
    if "sources" in params:
        kwargs["sources"] = {LISTING: kwargs.pop("listings"), SOLD: kwargs.pop("sales")}
    if "folder" in params:
        path = kwargs.pop("exports")
        prefix = kwargs.pop("prefix", "")
        kwargs["folder"] = ExportFolder(
            get_session(), path, prefix, multiline=multiline
        )
    if "spark" in params:
        kwargs["spark"] = get_session()
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report as JSON. Spark configuration comes from ``spark-submit``."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    func = COMMANDS[options.pop("command")]
    with temporary_scratch():
        result = func(**_resolve_arguments(func, options))
    if result is not None:
        print(json.dumps(result.report, indent=2, default=str))
