"""Models that predict a sale's close price, days on market, probability of selling above list price or living area.

All are regularized linear models over hashed features. A postal code with many sales gets its own effect, while one
with few falls back on its city and county. Missing or unseen inputs contribute nothing to the prediction.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.functions import quoted
from homemarket.operators.sizing import ensure_parallelism
from homemarket.sources.files import Location
from homemarket.sources.scratch import materialize, temporary_scratch

log = logging.getLogger(__name__)

_HASHED_FEATURES = 1 << 16
_MAX_ITERATIONS = 2000


def _numeric_features(
    name: str, column: str, min_value: float, max_value: float, scaled_expr: str
) -> dict[str, str]:
    """Build a roughly zero-centred feature and a missing-value indicator that replaces it when null or out of range."""
    in_range = f"{column} BETWEEN {min_value} AND {max_value}"
    return {
        name: f"IF({in_range}, {scaled_expr}, NULL)",
        f"{name}_unknown": f"IF({in_range}, NULL, 1D)",
    }


def _seasonal_features(date_col: str) -> dict[str, str]:
    angle = f"2 * pi() * dayofyear({date_col}) / 365.25D"
    return {"season_sine": f"sin({angle})", "season_cosine": f"cos({angle})"}


# Feature groups map feature names to SQL expressions. Strings are treated as categorical and numbers as continuous.
_SUBTYPE_FEATURES = {"subtype": "property_sub_type"}
_COUNTY_FEATURES = {"county": "county_or_parish"}
_LOCATION_FEATURES = _COUNTY_FEATURES | {
    "city": "lower(trim(city))",
    "postal_code": "left(trim(postal_code), 5)",
}
_AREA_FEATURES = _numeric_features(
    "area", "living_area", 150, 15_000, "ln(living_area / 1600)"
)
_BUILDING_FEATURES = (
    _numeric_features("bedrooms", "bedrooms_total", 0, 9, "bedrooms_total - 3")
    | _numeric_features(
        "bathrooms", "bathrooms_total_integer", 0, 9, "bathrooms_total_integer - 2"
    )
    | _numeric_features(
        "lot", "lot_size_acres", 0.005, 200, "ln(lot_size_acres / 0.15D)"
    )
    | _numeric_features("age", "year_built", 1800, 2100, "(1980 - year_built) / 30")
)
_ROOM_COUNT_FEATURES = {
    "bedroom_count": "string(bedrooms_total)",
    "bathroom_count": "string(bathrooms_total_integer)",
}
_AMENITY_FEATURES = {
    "waterfront": "double(waterfront_yn = 'True')",
    "basement": "double(basement_yn = 'True')",
}
_HOME_FEATURES = (
    _SUBTYPE_FEATURES
    | _LOCATION_FEATURES
    | _AREA_FEATURES
    | _BUILDING_FEATURES
    | _AMENITY_FEATURES
)
_LISTING_FEATURES = (
    _HOME_FEATURES
    | _numeric_features(
        "asking_price", "original_list_price", 2e4, 5e7, "ln(original_list_price / 8e5)"
    )
    | _seasonal_features("listing_contract_date")
)


@dataclass(frozen=True)
class _TrainingStats:
    """Training set statistics needed at prediction time, in addition to the coefficients."""

    row_count: int
    least_label: float | None
    most_label: float | None
    middle_day: int | None


@dataclass(frozen=True)
class Predictor:
    """A linear model specification: its features, label and regularization.

    ``label`` is a SQL expression for the transformed target, and ``inverse`` maps ``fitted`` back to the original
    scale. ``prior_rows`` sets the regularization strength: an effect supported by about that many rows is shrunk by
    half. ``trend`` names a date column used to fit a linear time trend.
    """

    features: Mapping[str, str]
    label: str
    inverse: str = "fitted"
    prior_rows: float = 1.0
    is_yes_or_no: bool = False
    trend: str | None = None

    @temporary_scratch()
    def train(self, df: DataFrame, path: str) -> None:
        """Fit the model on ``df`` and save it to ``path``, overwriting any existing model.

        All rows with a non-null label are used. Labels far from the median are often data entry errors, so Huber
        weights cap their influence beyond three interquartile ranges.
        """
        model_dir = Location(df.sparkSession, path)
        labelled = df.withColumn("label", F.expr(f"double({self.label})")).filter(
            "label IS NOT NULL"
        )
        stats, weight = self._describe(labelled)
        if stats.row_count:
            train_df = materialize(
                self._with_features(labelled, stats).select("label", "features", weight)
            )
            model = Pipeline(
                stages=[self._learner(self.prior_rows / stats.row_count)]
            ).fit(train_df)
            if model.stages[0].summary.totalIterations >= _MAX_ITERATIONS:
                raise RuntimeError(
                    f"learning {self.label} did not converge in {_MAX_ITERATIONS} iterations"
                )
            model.write().overwrite().save(str(model_dir / "coefficients"))
        else:
            log.warning(
                "There are no rows to learn %s from; all predictions will be alike",
                self.label,
            )
        (model_dir / "training.json").write_json(asdict(stats))

    def predict(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Load the model from ``path`` and add its predictions as ``output_col``."""
        model_dir = Location(df.sparkSession, path)
        stats = _TrainingStats(**(model_dir / "training.json").read_json())
        if stats.row_count:
            scored = PipelineModel.load(str(model_dir / "coefficients")).transform(
                self._with_features(df, stats)
            )
            unclipped = (
                F.get(vector_to_array(F.col("_chances")), 1)
                if self.is_yes_or_no
                else F.col("prediction")
            )
            fitted = F.greatest(
                F.least(unclipped, F.lit(stats.most_label)), F.lit(stats.least_label)
            )
        else:
            scored = df
            fitted = F.lit(0.5 if self.is_yes_or_no else 0.0)
        return scored.withColumn("fitted", fitted).selectExpr(
            *map(quoted, df.columns), f"{self.inverse} AS {output_col}"
        )

    @property
    def _day(self) -> str:
        return f"unix_date(date({self.trend}))" if self.trend else "0"

    def _describe(self, labelled: DataFrame) -> tuple[_TrainingStats, Column]:
        """Return the training statistics and the Huber ``weight`` column."""
        count, quartiles, min_label, max_label, median_day = labelled.selectExpr(
            "count(*)",
            "approx_percentile(label, array(0.25, 0.5, 0.75), 100)",
            "min(label)",
            "max(label)",
            f"approx_percentile({self._day}, 0.5, 100)",
        ).first()
        delta = 3 * (quartiles[2] - quartiles[0]) if count else 0
        weight = (
            delta / F.greatest(F.abs(F.col("label") - quartiles[1]), F.lit(delta))
            if delta
            else F.lit(1.0)
        )
        return _TrainingStats(count, min_label, max_label, median_day), weight.alias(
            "weight"
        )

    def _with_features(self, df: DataFrame, stats: _TrainingStats) -> DataFrame:
        features = dict(self.features)
        if self.trend:
            years = f"({self._day} - ({stats.middle_day})) / 365.25D"
            features |= _numeric_features("trend", years, -10, 10, years)
        input_cols = {f"_{name}": F.expr(expr) for name, expr in features.items()}
        hasher = FeatureHasher(
            inputCols=list(input_cols),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        return hasher.transform(ensure_parallelism(df).withColumns(input_cols))

    def _learner(self, reg_param: float) -> LinearRegression | LogisticRegression:
        params = dict(
            regParam=reg_param,
            standardization=False,
            weightCol="weight",
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        if self.is_yes_or_no:
            return LogisticRegression(
                family="binomial", probabilityCol="_chances", **params
            )
        return LinearRegression(solver="l-bfgs", **params)


# List price is excluded because this model is meant for homes that don't have one.
CLOSE_PRICE = Predictor(
    _HOME_FEATURES | _seasonal_features("close_date"),
    "ln(close_price)",
    "exp(fitted)",
    trend="close_date",
)

# These two models use only features available on the listing date.
DAYS_ON_MARKET = Predictor(
    _LISTING_FEATURES, "log1p(days_on_market)", "expm1(fitted)", prior_rows=8
)
SOLD_ABOVE_LIST = Predictor(
    _LISTING_FEATURES, "close_price > list_price", prior_rows=2, is_yes_or_no=True
)

# Price is excluded, since price per square foot would otherwise be circular for imputed areas.
LIVING_AREA = Predictor(
    _SUBTYPE_FEATURES | _COUNTY_FEATURES | _BUILDING_FEATURES | _ROOM_COUNT_FEATURES,
    "ln(living_area)",
    "exp(fitted)",
    prior_rows=5,
)
