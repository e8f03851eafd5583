"""A merge-on-read table with one current row per key, where upsert cost is roughly proportional to batch size."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.operators.history import latest_rows
from homemarket.operators.sizing import join_lookup
from homemarket.sources.snapshots import SnapshotTable


class UpsertTable:
    """Writes each upsert as a separate delta layer. Reads resolve each key to the latest layer that contains it.

    Once there are ``most_layers`` layers, the next upsert compacts them into one. ``notes`` is the metadata committed
    with each upsert.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], most_layers: int = 24
    ):
        self._layers = SnapshotTable(spark, path)
        self._keys = list(keys)
        self._most_layers = most_layers

    @property
    def exists(self) -> bool:
        return self._layers.exists

    @property
    def notes(self) -> dict[str, Any]:
        return self._layers.notes

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current row per key. If ``keys_df`` is given, filter to its keys before deduplicating."""
        df = self._layers.read()
        if keys_df is not None:
            df = join_lookup(
                df, keys_df.select(self._keys).distinct(), self._keys, "semi"
            )
        return (self._newest(df) if len(self._layers.folders) > 1 else df).drop(
            "_layer"
        )

    def upsert(self, df: DataFrame, notes: Mapping[str, Any]) -> None:
        """Insert or update the rows in ``df``, which must have one row per key."""
        layer_id = self.notes.get("layer", -1) + 1
        replaced_layers = []
        df = df.withColumn("_layer", F.lit(layer_id))
        if len(self._layers.folders) >= self._most_layers:
            df = self._newest(df.unionByName(self._layers.read()))
            replaced_layers = None
        self._layers.replace(
            df.hint("rebalance"),
            F.lit(layer_id),
            replaced_layers,
            {**notes, "layer": layer_id},
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_rows(df, self._keys, ["_layer"])
