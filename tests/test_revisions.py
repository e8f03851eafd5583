import statistics

from homemarket.operators import revisions
from homemarket.operators.aggregation import summarize
from homemarket.session import create_small_dataframe
from tests.support import rows


def test_metric_revisions_avoid_cross_joining_exports_and_price_bands(
    spark, monkeypatch
):
    sales = [
        ("North", float(round(10_000 * 1.008**n)), 0, 20 if n % 7 == 0 else None)
        for n in range(1000)
    ]
    sales += [
        ("North", 530_000.0 + 25 * export, export, None) for export in range(1, 40)
    ]
    group_counts = []

    def summarize_spy(df, keys, **measures):
        summary_df = summarize(df, keys, **measures)
        group_counts.append(summary_df.count())
        return summary_df

    monkeypatch.setattr(revisions, "summarize", summarize_spy)
    sales_df = create_small_dataframe(
        spark, sales, "county string, close_price double, since int, until int"
    )
    actual = rows(
        revisions.compute_metric_revisions(sales_df, ["county"]),
        "exported_at",
        "closed_sales",
        "median_close_price",
    )
    prices_by_export = [
        [
            price
            for _, price, valid_from, valid_to in sales
            if valid_from <= export < (valid_to or 40)
        ]
        for export in range(40)
    ]
    assert actual == [
        (export, len(prices), round(statistics.median(prices)))
        for export, prices in enumerate(prices_by_export)
    ]
    assert max(group_counts) < 6 * len(sales)
