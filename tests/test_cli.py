import json

import pytest

from homemarket import cli
from homemarket.queries.catalog import QUERIES
from tests.deliveries import make_export_csv, make_input_files
from tests.support import configured, rows, write_files


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    cli.main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_error_message_lists_missing_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["enrich", "--sales", "here"])
    assert "--listings, --rate-file, --output" in capsys.readouterr().err


def test_downstream_job_reads_upstream_output_directory(spark, tmp_path, capsys):
    exports_dir = write_files(tmp_path / "in", make_input_files())
    cli.main(
        f"ingest --exports {exports_dir} --months 202401 202402 --datasets sold --output {tmp_path}/a".split()
    )
    assert json.loads(capsys.readouterr().out)["rows"] == {
        "sold": {"combined": 8, "residential": 6}
    }
    cli.main(
        f"outliers --sales {tmp_path}/a/sold --multiple 3 --output {tmp_path}/b".split()
    )
    assert json.loads(capsys.readouterr().out)["rows"] == {"flagged": 6, "filtered": 5}


def test_single_line_option_splits_large_csv_into_multiple_partitions(spark, tmp_path):
    exports_dir = write_files(
        tmp_path / "in", {"Sold202401.csv": make_export_csv(*range(1, 500))}
    )
    command = f"ingest --exports {exports_dir} --months 202401 202401 --datasets sold --single-line --output {tmp_path}/a"
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        cli.main(command.split())
    assert len(list(tmp_path.glob("a/sold/*.parquet"))) >= 5
    assert rows(spark.read.parquet(f"{tmp_path}/a/sold").groupBy("city").count()) == [
        ("Peña", 499)
    ]


def test_query_command_writes_result_to_output_path(spark, awkward_warehouse, tmp_path):
    cli.main(
        f"query --name standardize_names --warehouse {awkward_warehouse} --output {tmp_path}/names".split()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/names")
        .filter("raw_name = 'ALDER'")
        .first()
        .standard_name
        == "Alder"
    )
