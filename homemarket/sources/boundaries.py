"""Read district boundaries from raw GeoJSON and cache the converted layers for later runs.

A layer has one row per feature, with ``file_name``, ``district_id`` (the feature's index), ``district_name`` and
``polygons`` in degrees.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions.geometry import (
    POLYGONS_TYPE,
    STRICT_JSON,
    mercator_to_degrees,
    parse_polygons,
)
from homemarket.sources.files import CommitLog, Location, compute_content_fingerprint
from homemarket.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Property keys that publishers have used for the district name, in priority order.
NAME_PROPERTIES = ("DistrictName", "DISTRICTNA", "District", "NAME")

# Coordinates are read as a JSON string because their nesting depth depends on the geometry type.
_GEOMETRY_SCHEMA = "struct<type: string, coordinates: string>"
_FEATURE_COLLECTION_SCHEMA = f"""struct<
    type: string,
    crs: struct<properties: struct<name: string>>,
    features: array<struct<properties: map<string, string>, geometry: {_GEOMETRY_SCHEMA}>>>"""
_END_SENTINEL = "end of the text"
_STORED_FEATURE_SCHEMA = f"""
    properties struct<file_name: string, district_id: bigint, district_name: string>,
    geometry struct<coordinates: {POLYGONS_TYPE}>"""

_IS_WGS84 = "(crs IS NULL OR endswith(crs, 'CRS84') OR endswith(crs, ':4326'))"
_IS_WEB_MERCATOR = "endswith(crs, ':3857')"


def _parse_geojson_strict(column: str, schema: str) -> Column:
    """Parse ``column`` as GeoJSON, returning null unless it contains exactly one object matching ``schema``.

    ``from_json`` ignores trailing content. To detect it, the input is wrapped in an array followed by a sentinel
    object, which must parse as the second element.
    """
    wrapped = F.concat(
        F.lit('{"documents": ['), column, F.lit(f', {{"type": "{_END_SENTINEL}"}}]}}')
    )
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "unreadable"}
    parsed = F.from_json(
        wrapped, f"documents array<{schema}>, unreadable string", options
    )

    def extract_valid_document(result: Column) -> Column:
        document, sentinel = (F.get(result["documents"], index) for index in (0, 1))
        return F.when(
            result["unreadable"].isNull() & (sentinel["type"] == _END_SENTINEL),
            document,
        )

    return F.get(F.transform(F.array(parsed), extract_valid_document), 0)


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per GeoJSON file, with ``file_name``, ``crs``, ``features`` and a ``rejection`` reason if invalid."""
    parsed = F.explode(
        F.array(_parse_geojson_strict("value", _FEATURE_COLLECTION_SCHEMA))
    ).alias("collection")
    return (
        spark.read.text(path, wholetext=True)
        .select(
            F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
            parsed,
        )
        .select("*", "collection.*")
        .withColumn(
            "crs",
            F.expr(
                "IF(crs IS NULL, NULL, coalesce(crs.properties.name, 'without a name'))"
            ),
        )
        .selectExpr(
            "file_name",
            "crs",
            "features",
            f"""CASE
                WHEN collection IS NULL THEN 'not valid GeoJSON'
                WHEN type IS DISTINCT FROM 'FeatureCollection' OR features IS NULL THEN 'not a FeatureCollection'
                WHEN NOT ({_IS_WGS84} OR {_IS_WEB_MERCATOR}) THEN concat('unsupported coordinate system ', crs)
            END AS rejection""",
        )
    )


def resolve_name_column(
    collections: DataFrame, candidates: Sequence[str] = NAME_PROPERTIES
) -> DataFrame:
    """Add ``name_property``: the first candidate found in any feature, falling back to the file's first property."""
    property_keys = F.expr(
        "flatten(transform(features, feature -> coalesce(map_keys(feature.properties), array())))"
    )
    matching_keys = F.array_intersect(F.lit(list(candidates)), property_keys)
    return collections.withColumn(
        "name_property", F.coalesce(F.get(matching_keys, 0), F.get(property_keys, 0))
    )


def normalize_crs(features: DataFrame) -> DataFrame:
    """Reproject ``polygons`` to WGS84 degrees and drop ``crs``. A null CRS is treated as WGS84."""
    return features.withColumn(
        "polygons",
        F.when(F.expr(_IS_WGS84), F.col("polygons"))
        .when(F.expr(_IS_WEB_MERCATOR), mercator_to_degrees("polygons"))
        .otherwise(
            F.expr("raise_error(concat('unsupported coordinate system ', crs))")
        ),
    ).drop("crs")


def _layer_from_collections(collections: DataFrame) -> DataFrame:
    """Explode valid collections into a layer. One task explodes each file, so repartition to parse in parallel."""
    return (
        collections.filter("rejection IS NULL")
        .selectExpr(
            "file_name",
            "crs",
            "name_property",
            "posexplode(features) AS (position, feature)",
        )
        .repartition(
            collections.sparkSession.sparkContext.defaultParallelism,
            "file_name",
            "position",
        )
        .select(
            "file_name",
            "crs",
            F.expr("bigint(position) AS district_id"),
            F.expr(
                "try_element_at(feature.properties, name_property) AS district_name"
            ),
            parse_polygons(
                "feature.geometry.type", "feature.geometry.coordinates"
            ).alias("polygons"),
        )
        .transform(normalize_crs)
    )


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer from a GeoJSON file, a folder of GeoJSON files, or a stored layer, skipping invalid files."""
    if features_path := _find_stored_features_path(Location(spark, path)):
        return read_stored_layer(spark, features_path)
    return _layer_from_collections(
        resolve_name_column(read_feature_collections(spark, path))
    )


def layer_from_table(districts: DataFrame) -> DataFrame:
    """Build a layer from a table with ``district_id``, ``district_name`` and GeoJSON strings in ``geometry_json``."""
    geometry = _parse_geojson_strict("geometry_json", _GEOMETRY_SCHEMA)
    return (
        districts.repartition(
            districts.sparkSession.sparkContext.defaultParallelism, "district_id"
        )
        .select("district_id", "district_name", F.inline(F.array(geometry)))
        .select(
            "district_id",
            "district_name",
            parse_polygons("type", "coordinates").alias("polygons"),
        )
    )


def write_boundaries(layer: DataFrame, path: str) -> None:
    """Overwrite ``path`` with newline-delimited GeoJSON Features, which can be written and read in parallel."""
    properties = ", ".join(column for column in layer.columns if column != "polygons")
    features = layer.selectExpr(
        "'Feature' AS type",
        f"struct({properties}) AS properties",
        "IF(polygons IS NULL, NULL, struct('MultiPolygon' AS type, polygons AS coordinates)) AS geometry",
    )
    features.write.mode("overwrite").json(path, ignoreNullFields=False)


def _find_stored_features_path(source: Location) -> str | None:
    """Return the features path if :func:`write_boundaries` or :func:`store_layer` wrote ``source``, else None."""
    names = source.names()
    if names == ["features", "journal"]:
        if not (CommitLog(source / "journal").latest() or {}).get("is_complete"):
            raise ValueError(f"the layer at {source} was not stored to the end")
        return str(source / "features")
    has_only_json_parts = names and all(
        name.startswith("part-") and name.endswith(".json") for name in names
    )
    return str(source) if has_only_json_parts else None


def read_stored_layer(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(_STORED_FEATURE_SCHEMA)
        .json(path)
        .selectExpr("properties.*", "geometry.coordinates AS polygons")
    )


@dataclass(frozen=True)
class StoredLayer:
    layer: DataFrame
    rejected: dict[str, str]
    was_reused: bool


def store_layer(
    spark: SparkSession,
    boundaries: str | DataFrame,
    store_path: str,
    refresh: bool = False,
) -> StoredLayer:
    """Convert boundaries to a layer and cache it at ``store_path`` for reuse, even if the source is later deleted.

    ``boundaries`` is a GeoJSON file, a folder of GeoJSON files, or a table accepted by :func:`layer_from_table`. The
    layer is rebuilt if ``refresh`` is set or the source has changed. If ``boundaries`` already points to a stored
    layer, it is read in place.
    """
    if isinstance(boundaries, str) and (
        features_path := _find_stored_features_path(Location(spark, boundaries))
    ):
        return StoredLayer(read_stored_layer(spark, features_path), {}, was_reused=True)
    root = Location(spark, store_path)
    commit_log = CommitLog(root / "journal")
    features_path = str(root / "features")
    entry = commit_log.latest()
    version = _get_source_version(spark, boundaries)
    is_reusable = (
        entry is not None
        and entry["is_complete"]
        and version in (None, entry["source"])
        and not refresh
    )
    if not is_reusable:
        layer, rejected = _convert_boundaries(spark, boundaries)
        if entry is not None:
            commit_log.append({"is_complete": False})
        write_boundaries(layer, features_path)
        entry = {"is_complete": True, "source": version, "rejected": rejected}
        commit_log.append(entry)
    for file_name, reason in entry["rejected"].items():
        log.warning("Rejected the boundary file %s: %s", file_name, reason)
    return StoredLayer(
        read_stored_layer(spark, features_path), entry["rejected"], is_reusable
    )


def _get_source_version(spark: SparkSession, boundaries: str | DataFrame) -> str | None:
    if isinstance(boundaries, DataFrame):
        return compute_content_fingerprint(
            boundaries.select("district_id", "district_name", "geometry_json")
        )
    source = Location(spark, boundaries)
    return f"{source} {source.version()}" if source.exists() else None


def _convert_boundaries(
    spark: SparkSession, boundaries: str | DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    if isinstance(boundaries, DataFrame):
        return layer_from_table(boundaries), {}
    collections = checkpoint(
        resolve_name_column(read_feature_collections(spark, boundaries))
    )
    validation_results = collections.select(
        "file_name", "rejection", "name_property"
    ).collect()
    for file_name, rejection, name_property in validation_results:
        if rejection is None and name_property not in NAME_PROPERTIES:
            log.warning(
                "%s has no known name property; naming its districts by %s",
                file_name,
                name_property,
            )
    return _layer_from_collections(collections), {
        file_name: rejection
        for file_name, rejection, _ in validation_results
        if rejection
    }
