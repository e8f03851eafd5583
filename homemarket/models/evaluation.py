"""Metrics for evaluating model predictions against a simple baseline."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.operators.aggregation import median, summarize
from homemarket.operators.sizing import join_lookup


def with_median_baseline(
    scored: DataFrame, training: DataFrame, target: str, by: str | None = None
) -> DataFrame:
    """Add ``baseline``: the training median of the row's group, or the global median for null or unseen groups."""
    global_median = summarize(training, [], baseline=median(target)).scalar()
    if by is None:
        return scored.withColumn("baseline", global_median)
    group_medians = summarize(
        training.filter(f"{by} IS NOT NULL"), [by], baseline=median(target)
    )
    return join_lookup(scored, group_medians, [by]).withColumn(
        "baseline", F.coalesce("baseline", global_median)
    )


def median_relative_errors(
    scored: DataFrame, label_col: str, pred_col: str
) -> dict[str, float | None]:
    """Compute the median of ``|prediction / actual - 1|`` for ``pred_col`` and for ``baseline``."""
    errors = {
        name: median(f"abs({col} / {label_col} - 1)")
        for name, col in _error_columns(pred_col).items()
    }
    return summarize(scored, [], scored_rows="count(*)", **errors).first().asDict()


def mean_log_errors(
    scored: DataFrame, label_col: str, pred_col: str
) -> dict[str, float | None]:
    """Compute the mean of ``|ln(1 + prediction) - ln(1 + actual)|`` for ``pred_col`` and for ``baseline``."""
    errors = {
        name: f"avg(abs(log1p({col}) - log1p({label_col})))"
        for name, col in _error_columns(pred_col).items()
    }
    return summarize(scored, [], scored_rows="count(*)", **errors).first().asDict()


def _error_columns(pred_col: str) -> dict[str, str]:
    return {"model_error": pred_col, "baseline_error": "baseline"}


def area_under_roc(
    scored: DataFrame, label_expr: str, probability_col: str
) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    labelled = scored.selectExpr(f"double({label_expr}) AS label", probability_col)
    if not labelled.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, numBins=0
    ).evaluate(labelled)
