"""A small set of raw input files. All contents are synthetic test data."""

import json

HEADER = (
    "ListingKey,PropertyType,PropertySubType,City,CountyOrParish,PostalCode,ListingContractDate,PurchaseContractDate,"
    "CloseDate,OriginalListPrice,ClosePrice,LivingArea,DaysOnMarket,Latitude,Longitude,BasementYN,TaxYear,City,Pool\n"
)
SQUARE = [[[-119, 33], [-117, 33], [-117, 35], [-119, 35], [-119, 33]]]


def make_export_csv(
    *prices: int, city: str = "Peña", closed: str = "2024-02-05"
) -> str:
    row_template = "{0},Residential,Cabin,{1},North,02747,2024-01-02,2024-01-09,{2},100,{0},50,7,34,-118,,1999,Twin,Yes\n"
    return (
        HEADER
        + "".join(row_template.format(price, city, closed) for price in prices)
        + "0,Land\n"
    )


def make_input_files() -> dict[str, str]:
    features = [
        {
            "properties": {"NAME": name},
            "geometry": {"type": "Polygon", "coordinates": SQUARE},
        }
        for name in "AB"
    ]
    return {
        "Listing202401.csv": make_export_csv(1, 2, closed=""),
        "Sold202401.csv": make_export_csv(5),
        "Sold202401_filled.csv": make_export_csv(100, 101, 102, 103, 9000),
        "Sold202402.csv": make_export_csv(104, city="Alder", closed="TBD"),
        "rates.csv": "day,rate\n2024-01-04,6.5\n",
        "districts.geojson": json.dumps(
            {"type": "FeatureCollection", "features": features}
        ),
    }
