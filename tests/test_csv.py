"""Tests for reading and writing CSV. All file contents are synthetic."""

import math
import os
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from homemarket.operators.cleaning import drop_twin_columns
from homemarket.operators.inference import infer_types
from homemarket.queries.steps import reading
from homemarket.session import create_small_dataframe
from homemarket.sources.csv import LATIN_1, MISSING_TOKENS, read_csv, deduplicate_names
from homemarket.sources.datasets import load_dataset, save_dataset
from homemarket.sources.files import Location
from homemarket.sources.headers import map_headers_to_columns
from homemarket.sources.rates import read_weekly_rates
from tests.support import assert_matches_sql, FEW_EXAMPLES_SETTINGS, rows, write_files


def test_deduplicate_names_appends_numeric_suffixes():
    assert deduplicate_names(["a", "b", "a", "a"]) == ["a", "b", "a.1", "a.2"]
    assert deduplicate_names(["a", "a", "a.1"]) == ["a", "a.2", "a.1"]


def test_headers_map_to_unique_columns_regardless_of_order():
    expected = {
        "MLSAreaMajor": "mls_area_major",
        "MlsAreaMajor": "mls_area_major_alt",
        "BasementYn": "basement_yn_alt",
        "City": "city",
        "City.1": "city_1",
        "City 1": "city_1_alt",
        "CITY": "city_alt",
        "CITY.1": "city_alt_1",
        "city": "city_alt1",
        "Address1": "address1",
        "Address Line 1": "address_line_1",
        "Lone.1": "lone.1",
    }
    assert (
        map_headers_to_columns(expected)
        == map_headers_to_columns(reversed(expected))
        == expected
    )
    assert map_headers_to_columns(["POOL"], settled={"Pool": "pool"}) == {
        "Pool": "pool",
        "POOL": "pool_alt",
    }


def test_location_version_detects_same_size_edit_among_many_part_files(spark, tmp_path):
    location = Location(
        spark,
        write_files(
            tmp_path, {f"part-{n:03d}.csv": "ClosePrice\n100\n" for n in range(120)}
        ),
    )
    os.utime(tmp_path / "part-110.csv", (0, 1000))
    initial_version = location.version()
    assert location.version() == initial_version
    write_files(tmp_path, {"part-110.csv": "ClosePrice\n999\n"})
    assert location.version() != initial_version


def test_read_csv_handles_encoding_quoting_and_duplicate_headers(spark, tmp_path):
    write_files(tmp_path, {"one.csv": 'a,b,a\né,"x, ""y""\nz",NA\n\n"N/A", \\ \n#3\n'})
    df = read_csv(spark, str(tmp_path / "one.csv"), LATIN_1)
    assert df.columns == ["a", "b", "a.1"]
    assert rows(df) == [
        (None, " \\ ", None),
        ("#3", None, None),
        ("é", 'x, "y"\nz', None),
    ]


def test_load_dataset_reads_csv_with_bom_and_crlf(spark, tmp_path):
    write_files(tmp_path, {"sales.csv": "ClosePrice,City\r\n5,Peña\r\n"}, "utf-8-sig")
    assert rows(
        load_dataset(spark, str(tmp_path / "sales.csv")), "close_price", "city"
    ) == [("5", "Peña")]


def test_type_inference_is_lossless(spark):
    values = [
        ("1", "1", "True", "1", "02747", "9" * 19, None),
        ("-2", "2.5", "False", "x", "90001", "1", None),
    ]
    columns = ("whole", "real", "flag", "mixed", "PostalCode", "huge", "empty")
    typed_df = infer_types(
        create_small_dataframe(
            spark, values, ", ".join(f"{name} string" for name in columns)
        )
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
        "string",
    ]
    assert rows(typed_df)[1] == (1, 1.0, True, "1", "02747", "9" * 19, None)


def test_csv_scan_preserves_listing_values_and_types(spark, sample_warehouse):
    expected_sql = """
        SELECT row_id, listing_key, city, postal_code, if(isfinite(list_price), list_price, NULL) AS list_price,
            waterfront_yn = 'True' AS waterfront_yn, public_remarks
        FROM mls_listings"""
    listings_df = reading.csv_scan(spark, sample_warehouse)
    columns = (
        "row_id",
        "listing_key",
        "city",
        "postal_code",
        "list_price",
        "waterfront_yn",
        "public_remarks",
    )
    assert len(listings_df.columns) == 50
    assert_matches_sql(listings_df.select(*columns), expected_sql, sample_warehouse)


edge_case_text = st.text(
    st.sampled_from("a ,\"\\\n\r\t\0\x1c#'é東😀"), max_size=8
) | st.sampled_from(MISSING_TOKENS)
timestamps = st.datetimes(datetime(1678, 1, 1), datetime(2261, 1, 1))


@FEW_EXAMPLES_SETTINGS
@given(
    st.lists(
        st.tuples(edge_case_text, st.floats(), timestamps, st.none() | edge_case_text),
        min_size=60,
    )
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, values):
    values = [
        (first, n, *rest)
        for n, (first, *rest) in enumerate(
            [*values, ('x"\n' * 20_000, 0.1, None, None)]
        )
    ]
    df = create_small_dataframe(
        spark,
        values,
        "first string, n int, number double, moment timestamp_ntz, last string",
    )

    def nullify_missing(value):
        return (
            None
            if value in MISSING_TOKENS
            or isinstance(value, float)
            and not math.isfinite(value)
            else value
        )

    actual = (
        save_dataset(df, str(tmp_path_factory.mktemp("csv")), "csv")
        .orderBy("n")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        tuple(map(nullify_missing, row)) for row in values
    ]


def test_save_dataset_overwrites_existing_output(spark, tmp_path):
    save_dataset(spark.range(5), str(tmp_path), "csv")
    assert rows(save_dataset(spark.range(2), str(tmp_path), "csv")) == [(0,), (1,)]
    assert rows(save_dataset(spark.range(0), str(tmp_path), "csv")) == []


def test_read_weekly_rates_maps_columns_by_position(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "rates.csv": "DATE,SERIES\n2024-01-04,6.62\n2024-01-11,\n2024-01-18,.\n",
            "wide.csv": "a,b,c\n",
        },
    )
    assert rows(read_weekly_rates(spark, str(tmp_path / "rates.csv"))) == [
        (datetime(2024, 1, 4).date(), 6.62)
    ]
    with pytest.raises(ValueError, match="two columns"):
        read_weekly_rates(spark, str(tmp_path / "wide.csv"))
