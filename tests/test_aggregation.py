import random
import re

import numpy as np
import pytest

from homemarket.operators.aggregation import Quantile, median, summarize, summarize_each
from homemarket.operators.sizing import (
    find_skewed_keys,
    join_lookup,
    checkpoint_and_measure,
    ensure_parallelism,
    has_small_inputs,
)
from homemarket.session import create_small_dataframe
from homemarket.settings import MAX_BROADCAST_BYTES
from homemarket.sources.datasets import save_dataset
from tests.support import configured, with_read_counter, get_executed_plan, rows

PROBABILITIES = (0, 0.25, 0.5, 0.95, 1)
QUANTILES = {
    f"q{index}": Quantile("x", probability)
    for index, probability in enumerate(PROBABILITIES)
}


def make_edge_case_series() -> dict[str | None, list[float]]:
    rng = random.Random(3)
    return {
        "skewed": [rng.lognormvariate(13, 1) for _ in range(400)],
        "around zero": [rng.gauss(0, 1e-9) for _ in range(100)] + [0.0, -0.0],
        "clusters in clusters": [
            34 + rng.random() * 10.0 ** -rng.choice([3, 7, 11, 11]) for _ in range(301)
        ],
        "mostly ties": [7.0] * 200 + [1.0, 9.0],
        "extremes": [-1e300, 1e300] * 5 + [5e-324],
        "few": [1.0, 2.0, 3.0, 10.0],
        None: [float(n) for n in range(50)],
    }


def assert_quantiles_match_numpy(spark) -> None:
    series = make_edge_case_series()
    records = [
        (name, x) for name, values in series.items() for x in [*values, None]
    ] + [("only nulls", None)] * 20
    actual = summarize(
        create_small_dataframe(spark, records, "name string, x double"),
        ["name"],
        n="count(x)",
        **QUANTILES,
    )
    actual = {name: results for name, *results in actual.collect()}
    assert actual.pop("only nulls") == [0] + [None] * len(PROBABILITIES)
    assert actual.keys() == series.keys()
    for name, values in series.items():
        np.testing.assert_allclose(
            actual[name],
            [len(values), *np.quantile(values, PROBABILITIES)],
            rtol=1e-15,
            err_msg=name,
        )


def test_quantiles_of_small_groups_are_exact(spark):
    assert_quantiles_match_numpy(spark)


def test_quantiles_of_skewed_groups_are_exact(spark, as_if_large):
    assert_quantiles_match_numpy(spark)


def test_computes_quantiles_with_broadcast_disabled(spark, without_broadcasts):
    df = spark.range(101).selectExpr("id % 2 AS parity", "double(id) AS x")
    assert rows(summarize(df, ["parity"], middle=median("x"))) == [(0, 50.0), (1, 50.0)]


def test_global_aggregation_handles_large_and_empty_inputs(spark, as_if_large):
    df = spark.range(1000).selectExpr("double(id * id) AS x")
    assert rows(summarize(df, [], n="count(*)", middle=median("x"))) == [
        (1000, (499**2 + 500**2) / 2)
    ]
    assert rows(summarize(df.limit(0), [], n="count(*)", middle=median("x"))) == [
        (0, None)
    ]


def test_summarize_each_allows_special_characters_in_labels(spark):
    measures = {"it's": {"n": "count(*)"}, "back\\slash": {"n": "max(id)"}}
    assert rows(summarize_each(spark.range(5), "subject", measures)) == [
        ("back\\slash", 4),
        ("it's", 5),
    ]
    assert rows(summarize_each(spark.range(5), "subject", {})) == []


def test_only_small_inputs_skip_skew_detection(spark):
    assert has_small_inputs(spark.range(1000))
    assert not has_small_inputs(spark.range(1000).union(spark.range(10**9)))
    unknown_size_df = spark.createDataFrame([(1,)], "id int")
    assert not has_small_inputs(
        unknown_size_df.join(unknown_size_df, "id").checkpoint()
    )


def test_highly_compressed_file_with_many_rows_is_not_small_input(spark, tmp_path):
    for row_count, is_small in ((1000, True), (1_000_000, False)):
        saved_df = save_dataset(
            spark.range(row_count).selectExpr("7D AS x"), str(tmp_path / "100% alike")
        )
        assert has_small_inputs(saved_df) == is_small


def test_repartitions_only_inputs_that_underutilize_cores(spark, tmp_path):
    for row_count, file_count, should_repartition in (
        (100_000, 1, True),
        (100_000, 6, False),
        (100, 1, False),
    ):
        saved_df = save_dataset(
            spark.range(row_count, numPartitions=file_count), str(tmp_path)
        )
        assert (
            "Exchange" in get_executed_plan(ensure_parallelism(saved_df))
        ) == should_repartition


def test_only_keys_above_row_limit_are_skewed(spark, as_if_large):
    assert rows(
        find_skewed_keys(spark.range(17).selectExpr("id < 8 AS is_low"), ["is_low"])
    ) == [(False, 9)]


def test_size_estimate_includes_nested_fields(spark):
    measured = checkpoint_and_measure(
        spark.range(10).selectExpr(
            "array_repeat(struct(repeat('x', 1000) AS text), 100) AS items"
        )
    )
    assert (
        measured.row_count == 10
        and 1_000_000 < measured.byte_count < 1_100_000
        and measured.fits_broadcast
    )
    with configured(spark, {MAX_BROADCAST_BYTES.key: 1_000_000}):
        assert not measured.fits_broadcast


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    facts_df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(200).selectExpr("id div 2 AS key", "id AS label")
    joined_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert re.search(r"SortMergeJoin \[key#\w+, _salt#", get_executed_plan(joined_df))
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("content", ["id", "'all alike'"])
def test_salted_join_distributes_skewed_key_across_partitions(
    spark, without_broadcasts, content
):
    facts_df = spark.range(0, 900, numPartitions=30).selectExpr(
        f"{content} AS content", "id div 1000 AS key"
    )
    joined_df = join_lookup(facts_df, spark.range(5).toDF("key"), ["key"])
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in rows(partition_counts_df)) < 500


def test_skewed_aggregation_scans_source_twice(spark, as_if_large):
    df, rows_read = with_read_counter(
        spark.range(100).selectExpr("id < 3 AS is_small", "double(id) AS value")
    )
    assert rows(summarize(df, ["is_small"], middle=Quantile("value", 0.5))) == [
        (False, 51),
        (True, 1),
    ]
    assert rows_read.value == 2 * 100
