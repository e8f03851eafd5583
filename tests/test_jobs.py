"""Tests for the batch jobs on small inputs. All file contents are synthetic."""

import json

import pytest
from homemarket.plans.clean import clean
from homemarket.plans.features import features
from homemarket.plans.job import JobResult, StageRunner
from homemarket.schema import MissingColumnsError
from tests.support import with_read_counter, make_records_df, rows

MONTHS = ["202401", "202402"]


def test_clean_job_validates_all_schemas_before_writing(spark, tmp_path):
    records_df = make_records_df(spark, {})
    with pytest.raises(MissingColumnsError, match="longitude"):
        clean(
            spark,
            {"listing": records_df, "sold": records_df.drop("longitude")},
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_clean_job_scans_input_once(spark, tmp_path):
    records_df, rows_read = with_read_counter(
        make_records_df(spark, {"close_price": 0.0}, {"close_date": "TBD"})
    )
    report = clean(spark, {"sold": records_df}, str(tmp_path)).report
    assert (
        report["flags"]["sold"]["invalid_price_flag"] == 1
        and rows_read.value == report["rows"]["sold"] == 2
    )


def test_features_job_skips_steps_with_missing_columns(spark, tmp_path, caplog):
    sales_df = make_records_df(spark, {}).select(
        "close_price", "living_area", "property_type"
    )
    result = features(
        spark, sales_df, str(tmp_path / "never-read.geojson"), str(tmp_path / "out")
    )
    assert result.datasets.keys() == {"sold", "by_property_type"}
    assert rows(result.datasets["by_property_type"]) == [
        ("Residential", 1, 500.0, 500.0)
    ]
    assert (
        "Skipping the district match" in caplog.text
        and "Skipping the summary by county_or_parish" in caplog.text
    )


def test_failed_run_with_different_inputs_invalidates_completed_stage(spark, tmp_path):
    def run_failing_job(output: str) -> JobResult:
        raise RuntimeError("stopped")

    StageRunner(spark, str(tmp_path)).run(
        "stage", lambda output: JobResult({}, {}), inputs="old"
    )
    with pytest.raises(RuntimeError):
        StageRunner(spark, str(tmp_path)).run("stage", run_failing_job, inputs="new")
    runner = StageRunner(spark, str(tmp_path))
    runner.run("stage", lambda output: JobResult({}, {}), inputs="old")
    assert runner.skipped == []


def test_stage_reruns_when_output_dataset_is_missing(spark, tmp_path):
    for _ in range(2):
        runner = StageRunner(spark, str(tmp_path))
        runner.run(
            "stage", lambda output: JobResult({"not stored": spark.range(1)}, {})
        )
        assert runner.skipped == []
