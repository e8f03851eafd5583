import pytest

from homemarket.operators import tables
from homemarket.session import create_small_dataframe
from tests.support import get_executed_plan, rows


@pytest.fixture(scope="module")
def towns(spark):
    return create_small_dataframe(
        spark,
        [("b", 1), (None, 9), ("a", None), ("Z", 5), ("c", 5)],
        "town string, sales int",
    )


def collect_towns(df) -> list:
    return [row.town for row in df.collect()]


def test_filter_property_type_requires_exact_match(spark):
    data = [
        ("Residential",),
        ("residential",),
        ("ResidentialLease",),
        (" Residential",),
        (None,),
    ]
    assert rows(
        tables.filter_property_type(
            create_small_dataframe(spark, data, "property_type string")
        )
    ) == [("Residential",)]


@pytest.mark.parametrize(
    "kind, yes, no",
    [("boolean", True, False), ("int", 1, 0), ("string", "True", "False")],
)
def test_null_or_missing_flag_is_treated_as_unflagged(spark, kind, yes, no):
    df = create_small_dataframe(
        spark, [(1, yes), (2, no), (3, None)], f"n int, flag {kind}"
    )
    assert rows(tables.filter_unflagged(df, "flag"), "n") == [(2,), (3,)]
    assert tables.filter_unflagged(df, "absent").count() == 3


def test_selects_and_renames_columns(towns):
    assert tables.select_existing_columns(
        towns, ["sales", "absent", "town"]
    ).columns == ["sales", "town"]
    assert tables.select_or_null(towns, ["absent", "sales"]).first() == (None, 1)
    assert tables.rename_columns(towns, ["x", "y"]).columns == ["x", "y"]
    assert tables.rename_columns(towns, {"sales": "y"}).columns == ["town", "y"]


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 2 AS b, 1 AS a, 3 AS c")
    assert rows(tables.union_by_name([first_df, second_df, first_df])) == [
        (1, 2, None),
        (1, 2, None),
        (1, 2, 3),
    ]
    with pytest.raises(ValueError, match="no table"):
        tables.union_by_name([])


def test_sorts_by_code_point_with_nulls_last(towns):
    assert collect_towns(tables.sort_by_keys(towns, ["town"])) == [
        "Z",
        "a",
        "b",
        "c",
        None,
    ]
    assert collect_towns(tables.sort_by_metric(towns, "sales", ["town"])) == [
        None,
        "Z",
        "c",
        "b",
        "a",
    ]


def test_first_and_last_rows_avoid_full_sort(towns):
    assert collect_towns(tables.first_rows(towns, 2, ["town"])) == ["Z", "a"]
    assert collect_towns(tables.last_rows(towns, 3, ["town"])) == ["b", "c", None]
    assert "TakeOrdered" in get_executed_plan(tables.first_rows(towns, 2, ["town"]))
