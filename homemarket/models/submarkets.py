"""Submarket segmentation: k-means clustering of regions on a few positive, skewed measures."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.sources.files import Location


@dataclass(frozen=True)
class Submarkets:
    """A k-means model over features standardized as ``(ln(1 + measure) - mean) * scale``."""

    measures: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        regions: DataFrame,
        measures: Sequence[str],
        num_clusters: int = 5,
        seed: int = 1,
    ) -> "Submarkets":
        """Fit ``num_clusters`` non-empty clusters, or fewer if there aren't enough distinct points."""
        means = ", ".join(f"coalesce(avg(log1p({measure})), 0)" for measure in measures)
        scales = ", ".join(
            f"IF(min({m}) < max({m}), 1 / stddev_pop(log1p({m})), 0)" for m in measures
        )
        ((row_count, *scaling),) = regions.selectExpr(
            "count(*)", f"array({means})", f"array({scales})"
        ).collect()
        model = cls(list(measures), *scaling, centres=[[0.0] * len(measures)])
        if row_count == 0:
            return model

        points = regions.select(array_to_vector(model._point()).alias("features"))
        kmeans_model = KMeans(
            k=num_clusters, seed=seed, initSteps=5, maxIter=100, tol=1e-6
        ).fit(points)
        model = replace(
            model, centres=[centre.tolist() for centre in kmeans_model.clusterCenters()]
        )
        return model._filled_up(regions, num_clusters)

    def _filled_up(self, regions: DataFrame, num_clusters: int) -> "Submarkets":
        """Reseed each cluster that k-means left empty with the point farthest from its assigned centre."""
        model = self
        while True:
            farthest = F.max(F.struct(model._nearest().distance, model._point()))
            clusters = regions.groupBy(model._nearest().number).agg(farthest).collect()
            non_empty_centres = sorted(
                model.centres[cluster_id - 1] for cluster_id, _ in clusters
            )
            distance, point = max(tuple(candidate) for _, candidate in clusters)
            if len(non_empty_centres) >= num_clusters or distance < 1e-18:
                return replace(model, centres=non_empty_centres)
            model = replace(model, centres=[*non_empty_centres, point])

    def _coordinates(self) -> list[str]:
        return [
            f"(log1p({m}) - {mean!r}D) * {scale!r}D"
            for m, mean, scale in zip(self.measures, self.means, self.scales)
        ]

    def _point(self) -> Column:
        return F.expr(f"array({', '.join(self._coordinates())})")

    def _nearest(self) -> Column:
        def squared_distance(centre: Sequence[float]) -> str:
            return " + ".join(
                f"pow({expr} - ({value!r}D), 2)"
                for expr, value in zip(self._coordinates(), centre)
            )

        candidates = (
            f"struct({squared_distance(c)} AS distance, {n} AS number)"
            for n, c in enumerate(self.centres, start=1)
        )
        return F.expr(f"array_min(array({', '.join(candidates)}))")

    def assign(self, regions: DataFrame) -> DataFrame:
        """Add ``submarket``, the nearest cluster, numbered from 1 in ascending order of the first measure."""
        return regions.withColumn("submarket", self._nearest().number)

    def save(self, file: Location) -> None:
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> "Submarkets":
        return cls(**file.read_json())
