"""Validate the models against exact solutions, synthetic ground truth and held-out sales."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from homemarket.models import predictors
from homemarket.models.anomalies import score_anomalies
from homemarket.models.evaluation import area_under_roc
from homemarket.models.forecast import seasonal_forecast
from homemarket.models.regression import least_squares, repeat_sales_index
from homemarket.models.submarkets import Submarkets
from homemarket.operators.cleaning import with_types
from homemarket.queries.estimates import markets, predictions
from homemarket.session import create_small_dataframe
from tests.support import make_records_df, rows, run_duckdb_query

SPLIT_DATE = pd.Timestamp("2026-01-01")


@pytest.fixture(params=["awkward_warehouse", "sample_warehouse"])
def warehouse(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(sample_warehouse) -> pd.DataFrame:
    return run_duckdb_query("FROM {typed_sales}", sample_warehouse).set_index("row_id")


def to_pandas_by_row_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_id")


def median_relative_error(estimates: pd.Series, actual: pd.Series) -> float:
    return (estimates / actual - 1).abs().median()


def test_price_factors_match_numpy_least_squares(spark, warehouse):
    sql = """
        FROM {typed_sales} WHERE close_price > 0 AND living_area > 0 AND bedrooms_total >= 0
            AND bathrooms_total_integer >= 0 AND year_built BETWEEN 1800 AND 2026"""
    sales_by_county = {
        county: group
        for county, group in run_duckdb_query(sql, warehouse).groupby(
            "county_or_parish"
        )
        if len(group) >= 30
    }
    result = rows(markets.hedonic_price_factors(spark, warehouse))
    assert [row[0] for row in result] == list(sales_by_county) != []
    for (_, count, *fitted), group in zip(result, sales_by_county.values()):
        features = [
            np.ones(count),
            np.log(group.living_area),
            group.bedrooms_total,
            group.bathrooms_total_integer,
            2026 - group.year_built,
        ]
        log_prices = np.log(group.close_price)
        coefficients, (rss,), _, _ = np.linalg.lstsq(
            np.column_stack(features), log_prices
        )
        np.testing.assert_allclose(
            fitted, [*coefficients, 1 - rss / log_prices.var(ddof=0) / count], atol=1e-8
        )


def test_least_squares_returns_null_for_undefined_estimates(spark):
    points = [("constant input", a, 0.1, a) for a in (1.0, 2.0, 4.0)]
    points += [("constant target", a, a * a, 0.3) for a in (1.0, 2.0, 4.0, 5.0)]
    points += [
        ("dependent inputs", a, 0.1 * a + 7, a * a) for a in (1.0, 2.0, 4.0, 5.0)
    ]
    df = create_small_dataframe(
        spark, points, "name string, a double, b double, y double"
    )
    assert rows(least_squares(df, ["name"], "y", {"per_a": "a", "per_b": "b"})) == [
        ("constant input", 3, None, None, None, None),
        ("constant target", 4, pytest.approx(0.3), 0.0, 0.0, None),
        ("dependent inputs", 4, None, None, None, None),
    ]


def test_price_index_matches_least_squares_on_resale_pairs(spark, warehouse):
    sql = """
        SELECT *, year(close_day) || '-Q' || quarter(close_day) AS later,
            year(previous_close_day) || '-Q' || quarter(previous_close_day) AS earlier
        FROM {resales} WHERE later <> earlier"""
    pairs_by_county = run_duckdb_query(sql, warehouse).groupby("county_or_parish")
    result = (
        markets.repeat_sales_price_index(spark, warehouse)
        .toPandas()
        .groupby("county_or_parish")
    )
    assert result.ngroups == pairs_by_county.ngroups > 0
    for county, pairs in pairs_by_county:
        pair_counts = (
            pd.concat([pairs.earlier, pairs.later]).value_counts().sort_index()
        )
        connected_quarters = {pair_counts.idxmax()}
        for _ in pair_counts:
            connected_pairs = pairs[
                pairs.earlier.isin(connected_quarters)
                | pairs.later.isin(connected_quarters)
            ]
            connected_quarters |= {*connected_pairs.earlier, *connected_pairs.later}
        non_base_quarters = sorted(connected_quarters - {pair_counts.idxmax()})
        design = np.column_stack(
            [
                (connected_pairs.later == quarter) * 1.0
                - (connected_pairs.earlier == quarter)
                for quarter in non_base_quarters
            ]
        )
        expected = dict(
            zip(
                non_base_quarters,
                100
                * np.exp(
                    np.linalg.lstsq(design, np.log(connected_pairs.resale_ratio))[0]
                ),
            )
        )
        index = result.get_group(county).set_index("sale_quarter")
        assert index.price_index.to_dict() == pytest.approx(
            expected | {pair_counts.idxmax(): 100}, rel=1e-9
        )
        assert (
            index.pair_count.to_dict()
            == pair_counts[sorted(connected_quarters)].to_dict()
        )


def test_price_index_excludes_quarters_disconnected_from_base(spark):
    pairs = [
        ("c", date(2024, 1, 1), date(2024, 4, 1), 1.1),
        ("c", date(2025, 1, 1), date(2025, 4, 1), 2.0),
    ]
    df = create_small_dataframe(
        spark,
        pairs,
        "county_or_parish string, previous_close_day date, close_day date, resale_ratio double",
    )
    assert rows(repeat_sales_index(df)) == [
        ("c", "2024-Q1", 1, 100.0),
        ("c", "2024-Q2", 1, pytest.approx(110.0)),
    ]


def test_price_estimates_beat_county_median_baseline(spark, sample_warehouse, sales):
    result = to_pandas_by_row_id(
        predictions.estimate_close_prices(spark, sample_warehouse)
    )
    training, holdout = (
        sales[(sales.close_price > 0) & period]
        for period in (sales.close_date < SPLIT_DATE, sales.close_date >= SPLIT_DATE)
    )
    baseline = holdout.county_or_parish.map(
        training.groupby("county_or_parish").close_price.median()
    )
    assert sorted(result.index) == sorted(holdout.index)
    assert median_relative_error(
        result.estimated_price, holdout.close_price
    ) < 0.5 * median_relative_error(baseline, holdout.close_price)


def test_predicted_days_beat_median_baseline(spark, sample_warehouse, sales):
    result = to_pandas_by_row_id(
        predictions.predict_days_on_market(spark, sample_warehouse)
    )
    median_days = sales.days_on_market[
        (sales.days_on_market >= 0) & (sales.close_date < SPLIT_DATE)
    ].median()
    model_error, baseline_error = (
        (np.log1p(days) - np.log1p(result.days_on_market)).abs().mean()
        for days in (result.predicted_days, median_days)
    )
    assert model_error < 0.9 * baseline_error


def test_above_list_probability_meets_auc_and_calibration_thresholds(
    spark, sample_warehouse
):
    scored_df = predictions.predict_sale_above_list(spark, sample_warehouse)
    result = to_pandas_by_row_id(scored_df)
    positives, negatives = (
        result.probability[result.sold_above_list == label].to_numpy()
        for label in (True, False)
    )
    pairwise_auc = (np.sign(positives[:, None] - negatives) + 1).mean() / 2
    assert pairwise_auc > 0.68
    assert area_under_roc(scored_df, "sold_above_list", "probability") == pytest.approx(
        pairwise_auc
    )
    assert result.probability.mean() == pytest.approx(
        result.sold_above_list.mean(), abs=0.08
    )


def test_imputed_areas_beat_subtype_median_baseline(spark, sample_warehouse, sales):
    result = to_pandas_by_row_id(
        predictions.impute_living_area(spark, sample_warehouse)
    )
    training, holdout = (
        sales[(sales.living_area > 0) & period]
        for period in (sales.exported_at < SPLIT_DATE, sales.exported_at >= SPLIT_DATE)
    )
    baseline = holdout.property_sub_type.map(
        training.groupby("property_sub_type").living_area.median()
    )
    assert sorted(result.index) == sorted(sales.index.difference(training.index))
    assert result.known_area.dropna().to_dict() == holdout.living_area.to_dict()
    assert median_relative_error(
        result.estimated_area, result.known_area
    ) < 0.7 * median_relative_error(baseline, holdout.living_area)


@pytest.mark.parametrize(
    "query, column, most",
    [
        (predictions.estimate_close_prices, "estimated_price", 1e9),
        (predictions.predict_days_on_market, "predicted_days", 4000),
        (predictions.predict_sale_above_list, "probability", 1),
        (predictions.impute_living_area, "estimated_area", 90_000),
    ],
)
def test_predictions_for_edge_case_rows_are_in_range(
    spark, awkward_warehouse, query, column, most
):
    result = to_pandas_by_row_id(query(spark, awkward_warehouse))
    assert (
        len(result) > 30
        and result.index.is_unique
        and result[column].between(0, most).all()
    )


def test_predictors_handle_single_row_or_empty_training_set(spark, tmp_path):
    sale_df = with_types(make_records_df(spark, {}))
    for predictor, training_df, expected in (
        (predictors.CLOSE_PRICE, sale_df, 500_000),
        (predictors.SOLD_ABOVE_LIST, sale_df, 0),
        (predictors.SOLD_ABOVE_LIST, sale_df.limit(0), 0.5),
    ):
        predictor.train(training_df, str(tmp_path))
        assert predictor.predict(
            sale_df, str(tmp_path), "guess"
        ).first().guess == pytest.approx(expected)


def test_price_model_fits_rare_luxury_homes_and_is_robust_to_a_price_typo(
    spark, tmp_path
):
    typical_sales = [
        {"close_price": 500_000.0 * 1.01 ** (n % 41 - 20)} for n in range(400)
    ]
    luxury_sale = {"close_price": 4e7, "city": "Cliff", "postal_code": "99999"}
    training_df = with_types(
        make_records_df(
            spark, *typical_sales, *[luxury_sale] * 40, {"close_price": 5e8}
        )
    )
    predictors.CLOSE_PRICE.train(training_df, str(tmp_path))
    predictions_df = predictors.CLOSE_PRICE.predict(
        with_types(make_records_df(spark, {}, luxury_sale)), str(tmp_path), "guess"
    )
    assert rows(predictions_df, "guess") == [
        (pytest.approx(500_000, rel=0.02),),
        (pytest.approx(4e7, rel=0.35),),
    ]


def test_submarkets_are_compact_clusters(spark, sample_warehouse):
    result = markets.cluster_postal_submarkets(spark, sample_warehouse).toPandas()
    points = np.log1p(result.filter(like="median_"))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.submarket).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5] and result.closed_sales.min() >= 5
    assert (squared_distances.argmin(axis=1) + 1 == result.submarket).all()
    assert squared_distances.min(axis=1).sum() < 0.6 * points.size


def test_submarket_count_does_not_exceed_distinct_points(spark):
    features_df = create_small_dataframe(
        spark, [(1.0, 7.0)] * 50 + [(5.0, 7.0), (9.0, 7.0)], "price double, area double"
    )
    assigned_df = Submarkets.fit(features_df, ["price", "area"]).assign(features_df)
    assert rows(assigned_df.distinct(), "price", "submarket") == [
        (1.0, 1),
        (5.0, 2),
        (9.0, 3),
    ]


def test_forecast_is_no_worse_than_seasonal_naive_baseline(
    spark, sample_warehouse, sales
):
    result = markets.forecast_county_sales(spark, sample_warehouse).toPandas()
    close_dates = sales[
        (sales.close_price > 0) & sales.county_or_parish.notna()
    ].close_date
    assert (
        result.actual_sales.sum()
        == ((close_dates >= "2026-01-01") & (close_dates < "2026-07-01")).sum()
    )
    assert (
        result.last_year_sales.sum()
        == ((close_dates >= "2025-01-01") & (close_dates < "2025-07-01")).sum()
    )
    errors = (
        result[["forecast_sales", "last_year_sales"]]
        .sub(result.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales <= errors.last_year_sales


def test_forecast_reproduces_stable_seasonality_without_data_leakage(spark):
    training_rows = [
        (key, date(year, month, 1), scale * month)
        for key, scale in (("a", 1), ("b", 3))
        for year in (2024, 2025)
        for month in (1, 2, 9)
    ]
    future_rows = [("a", date(2026, 1, 1), 999), ("new", date(2026, 2, 1), 5)]
    df = create_small_dataframe(
        spark, training_rows + future_rows, "key string, month date, sales bigint"
    )
    result = rows(
        seasonal_forecast(df, "key", ("2024-01", "2025-12"), ("2026-01", "2026-03"))
    )
    assert [sales for _, _, sales in result] == pytest.approx([1, 2, 0, 3, 6, 0])


def test_multivariate_outliers_get_highest_anomaly_scores(spark):
    rng = np.random.default_rng(2)

    def sale(
        area: float,
        price_per_sqft: float,
        postal_code: str,
        bedrooms: float | None = None,
    ) -> dict:
        price = area * price_per_sqft * rng.lognormal(0, 0.05)
        default_bedrooms = area / 600 + rng.normal(0, 0.3)
        return {
            "postal_code": postal_code,
            "living_area": area,
            "close_price": price,
            "list_price": price * rng.lognormal(0, 0.02),
            "bedrooms_total": str(round(bedrooms or default_bedrooms)),
            "days_on_market": float(rng.integers(5, 60)),
        }

    outliers = [sale(900.0, 900, "cheap"), sale(900.0, 300, "cheap", bedrooms=5)]
    sale_with_nulls = dict.fromkeys(["close_price", "living_area", "days_on_market"])
    inliers = [
        sale(rng.uniform(800, 3000), *market)
        for market in [(300, "cheap"), (900, "dear")] * 200
    ]
    result = to_pandas_by_row_id(
        score_anomalies(
            with_types(make_records_df(spark, *outliers, sale_with_nulls, *inliers))
        )
    )
    assert (
        set(result.unusual_score.nlargest(2).index) == {1, 2}
        and result.unusual_score[[1, 2]].min() > 3.5
    )
    assert result.main_reason[[1, 2]].tolist() == ["close_price", "bedrooms_total"]
    assert np.isnan(result.unusual_score[3]) and (result.unusual_score > 3.5).sum() == 2


def test_anomalies_are_rare_and_within_outlier_fences(spark, warehouse):
    result = to_pandas_by_row_id(predictions.score_unusual_sales(spark, warehouse))
    assert sorted(result.index) == sorted(
        run_duckdb_query("FROM {typed_sales}", warehouse).row_id
    )
    assert (
        result.passes_fences[result.is_unusual].all()
        and result.is_unusual.mean() < 0.05
    )
