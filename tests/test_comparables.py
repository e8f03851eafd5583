from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from homemarket.operators.comparables import (
    ComparableRule,
    candidate_pairs,
    find_comparables,
)
from homemarket.operators.neighbours import nearest_in_box
from homemarket.session import create_small_dataframe
from tests.support import rows

SALES_SCHEMA = """row_id bigint, property_sub_type string, close_date timestamp_ntz, close_price double,
    latitude double, longitude double"""


@pytest.mark.parametrize(
    "rule, crowd",
    [
        (ComparableRule(), 10_000),
        (ComparableRule(), 3),
        (ComparableRule(count=2, within_metres=300, within_days=30), 1),
    ],
)
def test_find_comparables_matches_brute_force_search(spark, rule, crowd):
    """A third of the sales share one location; the rest cluster around it at several scales, across a grid boundary."""
    rng, size = np.random.default_rng(4), 900
    spread = rng.choice([0, 0, 1e-6, 1e-4, 3e-3, 5e-2], size)
    latitude, longitude = (
        np.round(centre + spread * rng.normal(size=size), 6)
        for centre in (41.5, -118.0)
    )
    day = np.where(
        rng.random(size) < 0.3,
        rng.choice([0, 180, 181], size),
        rng.integers(-200, 400, size),
    )
    subtype = rng.choice(["House", "House", "House", "Flat"], size)
    row_id = rng.permutation(size)

    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    expected = []
    for i in range(size):
        sin_half_dlat = np.sin((lat_rad - lat_rad[i]) / 2)
        sin_half_dlon = np.sin((lon_rad - lon_rad[i]) / 2)
        haversine = (
            sin_half_dlat**2 + np.cos(lat_rad) * np.cos(lat_rad[i]) * sin_half_dlon**2
        )
        metres = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))
        day_gap = day[i] - day
        eligible = (
            (subtype == subtype[i])
            & (day_gap >= 1)
            & (day_gap <= rule.within_days)
            & (metres <= rule.within_metres)
        )
        ranked = sorted(
            zip(np.round(metres[eligible], 3), row_id[eligible], day_gap[eligible])
        )[: rule.count]
        expected += [
            (row_id[i], rank, comp_id, days)
            for rank, (_, comp_id, days) in enumerate(ranked, start=1)
        ]

    close_dates = [
        datetime(1970, 1, 1, n % 24) + timedelta(days=int(days))
        for n, days in enumerate(day)
    ]
    sales_df = create_small_dataframe(
        spark,
        list(
            zip(
                row_id, subtype.tolist(), close_dates, [1.0] * size, latitude, longitude
            )
        ),
        SALES_SCHEMA,
    )
    comparables_df = find_comparables(sales_df, rule, crowd)
    assert rows(
        comparables_df, "row_id", "comp_rank", "comp_row_id", "days_before"
    ) == sorted(expected)


def test_candidate_pairs_avoid_cross_join_between_dense_clusters(spark):
    def count_pairs_per_box(size: int) -> list[int]:
        sales_df = spark.range(size).selectExpr(
            *(
                "id AS row_id",
                "1D AS close_price",
                "'House' AS property_sub_type",
                "int(id % 2) AS day",
            ),
            "34.004D + id % 2 * 0.008D + randn(1) * 1e-4D AS latitude",
            "-118.02D + id % 2 * 0.010D + randn(2) * 1e-4D AS longitude",
        )
        pairs_df = candidate_pairs(sales_df, ComparableRule(), crowd=32)
        return [count for _, count in pairs_df.groupBy("box").count().collect()]

    small_counts = count_pairs_per_box(2000)
    large_counts = count_pairs_per_box(8000)
    assert sum(large_counts) < 6 * sum(small_counts) and sum(large_counts) < 100 * 4000
    assert max(large_counts) <= 32 * 4000


def test_candidate_count_stays_close_to_comparable_count_in_dense_area(spark):
    size = 20_000
    sales_df = spark.range(size).selectExpr(
        *(
            "id AS row_id",
            "1D AS close_price",
            "'House' AS property_sub_type",
            "int(id % 400) AS day",
        ),
        "34.01D + rand(1) * 0.04D AS latitude",
        "-118.05D + rand(2) * 0.04D AS longitude",
    )
    assert (
        4.9 * size
        < candidate_pairs(sales_df, ComparableRule(), crowd=8000).count()
        < 6 * size
    )


def test_nearest_in_box_breaks_ties_by_lowest_row_id_at_scale():
    day = np.repeat(np.arange(900), 5)
    row_id = np.random.default_rng(5).permutation(len(day))
    constants = {
        "latitude": 34.0,
        "longitude": -118.0,
        "close_price": 1.0,
        "reach": 2000.0,
    }
    sales = pa.table(
        {"row_id": row_id, "day": day}
        | {name: [value] * len(day) for name, value in constants.items()}
    )
    actual = nearest_in_box(sales, sales, 5, 2000.0, 180)["comps"].to_pylist()
    expected = [
        sorted(row_id[(day < sale_day) & (day >= sale_day - 180)].tolist())[:5]
        for sale_day in day
    ]
    assert [[comp["comp_row_id"] for comp in comps] for comps in actual] == expected
