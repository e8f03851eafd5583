"""Name standardization and coordinate imputation using values from other records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import home_key, in_bounds, repair_encoding, squeeze_spaces
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.sizing import join_lookup


def build_standard_name_mapping(names: DataFrame) -> DataFrame:
    """Map each distinct ``name_kind`` and ``raw_name`` to a ``standard_name``, given one row per occurrence.

    Names are grouped if they differ only in case, whitespace or mis-encoded accents. The most frequent spelling is
    chosen, with ties preferring lowercase. The windows run over a name's distinct spellings, not every occurrence.
    """
    partition_clause = "PARTITION BY name_kind, folded"
    return (
        names.filter("raw_name IS NOT NULL")
        .groupBy("name_kind", "raw_name")
        .agg(F.expr("count(*) AS uses"))
        .withColumn("spelling", squeeze_spaces(repair_encoding("raw_name")))
        .withColumn("folded", F.lower("spelling"))
        .repartition("name_kind", "folded")
        .withColumn(
            "spelling_uses", F.expr(f"sum(uses) OVER ({partition_clause}, spelling)")
        )
        .withColumn(
            "winner",
            F.expr(f"max(struct(spelling_uses, spelling)) OVER ({partition_clause})"),
        )
        .selectExpr("name_kind", "raw_name", "uses", "winner.spelling AS standard_name")
    )


def fill_coordinates(records: DataFrame, donors: DataFrame) -> DataFrame:
    """Impute missing coordinates in typed records with the median for their home, falling back to their postal code.

    Adds ``fill_source`` (``recorded``, ``home``, ``postal_code`` or ``none``) and ``donor_count``. Only in-bounds
    donors are used. If a record has just one coordinate, that value is discarded. Records with both are not shuffled.
    """
    is_missing_coord = "latitude IS NULL OR longitude IS NULL"
    missing_df = records.filter(is_missing_coord).withColumn("home", home_key())
    donors = (
        donors.filter(in_bounds())
        .filter("postal_code IS NOT NULL")
        .withColumn("home", home_key())
    )

    def compute_median_coords(donor_df: DataFrame, key: str) -> DataFrame:
        medians = summarize(
            donor_df,
            [key],
            latitude=median("latitude"),
            longitude=median("longitude"),
            donor_count="count(*)",
        )
        return medians.selectExpr(
            key,
            f"struct(latitude, longitude, '{key}' AS fill_source, donor_count) AS _from_{key}",
        )

    home_donors = join_lookup(
        donors.filter("home IS NOT NULL"),
        missing_df.select("home").distinct(),
        ["home"],
        "semi",
    )
    filled = join_lookup(
        missing_df, compute_median_coords(home_donors, "home"), ["home"]
    )
    filled = join_lookup(
        filled, compute_median_coords(donors, "postal_code"), ["postal_code"]
    )
    filled = filled.withColumn(
        "_from", F.coalesce("_from_home", "_from_postal_code")
    ).withColumns(
        {
            "latitude": F.expr("_from.latitude"),
            "longitude": F.expr("_from.longitude"),
            "fill_source": F.expr("coalesce(_from.fill_source, 'none')"),
            "donor_count": F.expr("coalesce(_from.donor_count, 0)"),
        }
    )
    complete_df = records.filter(f"NOT ({is_missing_coord})").selectExpr(
        "*", "'recorded' AS fill_source", "0L AS donor_count"
    )
    return complete_df.unionByName(
        filled.drop("home", "_from", "_from_home", "_from_postal_code")
    )
