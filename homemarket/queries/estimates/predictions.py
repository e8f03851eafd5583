"""Sale-level predictions. Each model is trained on data before 2026 and evaluated on later sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.models import predictors
from homemarket.models.anomalies import score_anomalies
from homemarket.models.evaluation import (
    area_under_roc,
    mean_log_errors,
    median_relative_errors,
    with_median_baseline,
)
from homemarket.models.predictors import Predictor
from homemarket.operators.outliers import (
    ANY_OUTLIER_FLAG,
    OUTLIER_FIELDS,
    collect_iqr_bounds,
    flag_outliers,
    iqr_bounds,
)
from homemarket.plans.job import JobOutput
from homemarket.queries import inputs
from homemarket.sources.scratch import scratch_folder

TRAINING_END = "TIMESTAMP_NTZ '2026-01-01'"
ANOMALY_SCORE_THRESHOLD = 3.5

_HOME_FEATURES = (
    "property_sub_type",
    "county_or_parish",
    "city",
    "postal_code",
    "living_area",
    "bedrooms_total",
    "bathrooms_total_integer",
    "lot_size_acres",
    "year_built",
    "waterfront_yn",
    "basement_yn",
)
_LISTING_FEATURES = (*_HOME_FEATURES, "original_list_price", "listing_contract_date")


def _backtest(
    job_output: JobOutput,
    predictor: Predictor,
    sales_df: DataFrame,
    prediction_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Split sales at ``TRAINING_END``, train and save a model, and return the training set and saved holdout scores."""
    train_df = sales_df.filter(f"close_date < {TRAINING_END}")
    model_path = f"{job_output.path}/model"
    predictor.train(train_df, model_path)
    return train_df, job_output.save(
        "scored",
        predictor.predict(
            sales_df.filter(f"close_date >= {TRAINING_END}"), model_path, prediction_col
        ),
    )


def estimate_close_prices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate each holdout sale's price from home features and location only, alongside the actual close price."""
    job_output = JobOutput(spark, scratch_folder(spark, "price-model"))
    sales_df = inputs.read_priced_sales(
        spark, warehouse, "row_id", "close_date", *_HOME_FEATURES
    )
    train_df, scored_df = _backtest(
        job_output, predictors.CLOSE_PRICE, sales_df, "estimated_price"
    )
    evaluation_df = with_median_baseline(
        scored_df, train_df, "close_price", by="county_or_parish"
    )
    job_output.finish(
        {"scored": scored_df},
        median_relative_errors(evaluation_df, "close_price", "estimated_price"),
    )
    return scored_df.select("row_id", "close_price", "estimated_price")


def predict_days_on_market(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict each holdout sale's days on market as of its listing date, alongside the actual value."""
    job_output = JobOutput(spark, scratch_folder(spark, "days-model"))
    sales_df = inputs.sales(
        spark, warehouse, "row_id", "close_date", "days_on_market", *_LISTING_FEATURES
    )
    train_df, scored_df = _backtest(
        job_output,
        predictors.DAYS_ON_MARKET,
        sales_df.filter("days_on_market >= 0"),
        "predicted_days",
    )
    evaluation_df = with_median_baseline(scored_df, train_df, "days_on_market")
    job_output.finish(
        {"scored": scored_df},
        mean_log_errors(evaluation_df, "days_on_market", "predicted_days"),
    )
    return scored_df.select("row_id", "days_on_market", "predicted_days")


def predict_sale_above_list(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict the probability, as of the listing date, that each holdout sale closes above its list price."""
    job_output = JobOutput(spark, scratch_folder(spark, "above-list-model"))
    sales_df = inputs.read_priced_sales(
        spark, warehouse, "row_id", "close_date", "list_price", *_LISTING_FEATURES
    )
    sales_df = sales_df.filter("list_price > 0").withColumn(
        "sold_above_list", F.expr(predictors.SOLD_ABOVE_LIST.label)
    )
    _, scored_df = _backtest(
        job_output, predictors.SOLD_ABOVE_LIST, sales_df, "probability"
    )
    job_output.finish(
        {"scored": scored_df},
        {"area_under_roc": area_under_roc(scored_df, "sold_above_list", "probability")},
    )
    return scored_df.select("row_id", "sold_above_list", "probability")


def impute_living_area(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save all sales with missing or invalid living areas imputed, and return estimates for rows not used in training.

    These are the ``imputed`` rows and the ``holdout`` rows from later exports, whose known area measures the error.
    """
    job_output = JobOutput(spark, scratch_folder(spark, "area-model"))
    sales_df = inputs.sales(spark, warehouse)
    has_valid_area = "(living_area > 0) IS TRUE"
    model_path = f"{job_output.path}/model"
    train_df = sales_df.filter(
        f"{has_valid_area} AND exported_at < {TRAINING_END}"
    ).select(*_HOME_FEATURES)
    predictors.LIVING_AREA.train(train_df, model_path)
    imputed_df = predictors.LIVING_AREA.predict(
        sales_df, model_path, "estimated_area"
    ).withColumns(
        {
            "living_area_imputed": F.expr(f"NOT ({has_valid_area})"),
            "living_area": F.expr(f"IF({has_valid_area}, living_area, estimated_area)"),
        }
    )
    saved_df = job_output.save("sold", imputed_df)
    unseen_df = saved_df.filter(f"living_area_imputed OR exported_at >= {TRAINING_END}")
    evaluation_df = with_median_baseline(
        unseen_df.filter("NOT living_area_imputed"),
        train_df,
        "living_area",
        by="property_sub_type",
    )
    job_output.finish(
        {"sold": saved_df},
        median_relative_errors(evaluation_df, "living_area", "estimated_area"),
    )
    return unseen_df.selectExpr(
        "row_id",
        "IF(living_area_imputed, 'imputed', 'holdout') AS row_role",
        "IF(living_area_imputed, NULL, living_area) AS known_area",
        "estimated_area",
    )


def score_unusual_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale's anomaly score for price, size, rooms and timing in its location, and the top contributor.

    ``is_unusual`` flags high-scoring sales that the univariate IQR bounds miss.
    """
    columns = (
        "postal_code",
        "property_sub_type",
        "list_price",
        "bedrooms_total",
        "bathrooms_total_integer",
    )
    sales_df = inputs.sales(spark, warehouse, "row_id", *OUTLIER_FIELDS, *columns)
    return score_anomalies(
        flag_outliers(sales_df, collect_iqr_bounds(iqr_bounds(sales_df)))
    ).selectExpr(
        "row_id",
        "unusual_score",
        "main_reason",
        f"NOT {ANY_OUTLIER_FLAG} AS passes_fences",
        f"(unusual_score > {ANOMALY_SCORE_THRESHOLD}) IS TRUE AND NOT {ANY_OUTLIER_FLAG} AS is_unusual",
    )
