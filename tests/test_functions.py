import math
from datetime import date, datetime

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homemarket import functions as fn
from homemarket.functions.geometry import great_circle_metres, mercator_to_degrees
from homemarket.session import create_small_dataframe
from tests.support import FEW_EXAMPLES_SETTINGS


def evaluate(spark, expression, schema: str, *values) -> list:
    df = create_small_dataframe(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        schema,
    )
    return [result for (result,) in df.select(expression).collect()]


def test_parse_timestamp_accepts_supported_formats(spark):
    values = ("2024-02-29", "2024-03-10 02:30:00", "2261-12-31T23:59:59", "1678-01-01")
    assert evaluate(spark, fn.parse_timestamp("x"), "x string", *values) == list(
        map(datetime.fromisoformat, values)
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    values = (
        "2025-02-30",
        "0202-01-01",
        "2262-01-01",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024",
        "",
        None,
    )
    assert set(
        evaluate(
            spark, fn.parse_timestamp("x"), "x string", *values, "2024-01-05 24:00:00"
        )
    ) == {None}


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"3.0": 3, "1e3": 1000, " -2 ": -2, "+.5": 0.5, "7.": 7}
    invalid_cases = dict.fromkeys(
        [
            "1,200",
            "1d",
            "2f",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            "\t1",
            "٣",
            ".",
            "",
            None,
        ]
    )
    cases = valid_cases | invalid_cases
    assert evaluate(spark, fn.parse_number("x"), "x string", *cases) == list(
        cases.values()
    )


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert evaluate(
        spark, fn.finite("x"), "x double", -1.5, math.nan, math.inf, -math.inf
    ) == [-1.5, None, None, None]


def test_safe_divide_and_positive_ratio_differ_on_negative_divisors(spark):
    divisors = (0.0, None, -50.0, 50.0)
    assert evaluate(spark, fn.safe_divide("100", "x"), "x double", *divisors) == [
        None,
        None,
        -2,
        2,
    ]
    assert evaluate(spark, fn.positive_ratio("100", "x"), "x double", *divisors) == [
        None,
        None,
        None,
        2,
    ]


def test_round_half_even_rounds_ties_to_even_after_scaling(spark):
    assert evaluate(spark, fn.round_half_even("x"), "x double", 2.5, 3.5, -0.5) == [
        2,
        4,
        0,
    ]
    assert evaluate(spark, fn.round_half_even("x", 2), "x double", 1.015) == [1.01]


@FEW_EXAMPLES_SETTINGS
@given(
    st.lists(st.integers(-(10**9), 10**9), min_size=50, max_size=200),
    st.sampled_from([0, 1, 2, 4]),
)
def test_round_half_even_matches_numpy(spark, numerators, digits):
    values = [5 * numerator / 10 ** (digits + 1) for numerator in numerators]
    assert (
        evaluate(spark, fn.round_half_even("x", digits), "x double", *values)
        == np.round(values, digits).tolist()
    )


@FEW_EXAMPLES_SETTINGS
@given(
    st.lists(
        st.tuples(*[st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31))] * 2),
        min_size=30,
    )
)
def test_days_between_floors_elapsed_time(spark, intervals):
    overnight = (datetime(2024, 3, 9, 23), datetime(2024, 3, 10, 1))
    negative_interval = (datetime(2024, 3, 9, 10), datetime(2024, 3, 9, 9))
    dst_transition = (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30))
    intervals = [*intervals, overnight, negative_interval, dst_transition]
    actual = evaluate(
        spark, fn.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", *intervals
    )
    assert actual == [(end - start).days for start, end in intervals]


def test_month_key_and_month_label(spark):
    timestamps = (datetime(2024, 12, 31, 23, 59), None)
    assert evaluate(spark, fn.month_key("x"), "x timestamp_ntz", *timestamps) == [
        date(2024, 12, 1),
        None,
    ]
    assert evaluate(spark, fn.month_label("x"), "x timestamp_ntz", *timestamps) == [
        "2024-12",
        "NaT",
    ]
    assert evaluate(
        spark, fn.month_label("x", None), "x timestamp_ntz", *timestamps
    ) == ["2024-12", None]


def test_as_instant_ignores_session_time_zone(spark):
    assert evaluate(
        spark,
        F.unix_seconds(fn.as_instant("x")),
        "x timestamp_ntz",
        datetime(1970, 1, 2),
    ) == [86400]


def test_repair_encoding_fixes_one_level_of_mojibake(spark):
    # The mis-encoded names are synthetic.
    cases = {
        "PeÃ±a": "Peña",
        "Peña": "Peña",
        "Ã\x83Â±": "Ã±",
        "Ã± 東": "Ã± 東",
        "": "",
        None: None,
    }
    assert evaluate(spark, fn.repair_encoding("x"), "x string", *cases) == list(
        cases.values()
    )


def test_home_key_normalizes_case_and_whitespace(spark):
    addresses = [
        ("1", " 5  Elm ST "),
        ("1", "5 elm st"),
        ("1", "  "),
        (None, "5 elm st"),
        ("1", None),
    ]
    home_keys = evaluate(
        spark, fn.home_key(), "postal_code string, unparsed_address string", *addresses
    )
    assert home_keys == [("1", "5 elm st"), ("1", "5 elm st"), None, None, None]


def test_fingerprint_is_sensitive_to_null_position(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)]
    fingerprints = evaluate(
        spark,
        F.struct(*fn.fingerprint("a", "b").values()),
        "a string, b string",
        *pairs,
    )
    assert len(set(fingerprints)) == 4 and fingerprints[0] == fingerprints[-1]


def test_parse_polygons_accepts_only_well_formed_polygons(spark):
    coords = "[[[0, 0], [1, 0], [0, 1]]]"
    cases = [
        ("Polygon", coords),
        ("MultiPolygon", f"[{coords}]"),
        ("Point", "[0, 0]"),
        ("MultiPolygon", coords),
    ]
    cases += [
        ("Polygon", invalid)
        for invalid in (
            "[[[0], [1, 0]]]",
            "[[[0, null]]]",
            '[[["a", 1]]]',
            "[null]",
            None,
        )
    ]
    actual = evaluate(
        spark, fn.parse_polygons("kind", "text"), "kind string, text string", *cases
    )
    assert actual == [[[[[0, 0], [1, 0], [0, 1]]]]] * 2 + [None] * 7


def test_converts_mercator_metres_to_degrees(spark):
    polygons = [[[[0.0, 0.0], [20037508.342789244, 5621521.486192066]]]]
    (actual,) = evaluate(
        spark,
        mercator_to_degrees("x"),
        "x array<array<array<array<double>>>>",
        polygons,
    )
    np.testing.assert_allclose(actual, [[[[0, 0], [180, 45]]]], atol=1e-9)


def test_great_circle_distance(spark):
    actual = evaluate(
        spark,
        great_circle_metres("0D", "0D", "y", "x"),
        "y double, x double",
        (0.0, 0.0),
        (90.0, 33.0),
    )
    np.testing.assert_allclose(actual, [0, math.pi / 2 * 6_371_000])
