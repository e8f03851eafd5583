"""A small test warehouse in which nearly every row is an edge case. All data, including the mojibake, is synthetic.

Values are sampled from short lists, so duplicates, ties and skewed keys (a third of the rows) occur throughout.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_warehouse

_EXPORT_TIMES = [
    datetime(*day, 23, 30)
    for day in [
        (2024, 1, 31),
        (2024, 3, 31),
        (2024, 7, 29),
        (2024, 12, 31),
        (2025, 3, 31),
        (2026, 1, 31),
        (2026, 6, 30),
    ]
]
_INVALID_DATES = [
    None,
    "",
    "TBD",
    "2025-02-30",
    "0202-05-14",
    "9999-12-31",
    "03/05/2024",
    "2024-3-5",
    " 2024-03-05",
    "2024-03-05\n",
    "2024-03-05 24:00:00",
    "2024-03-05T10:00",
    "1677-12-31",
    "2262-01-01",
]
_EDGE_CASE_DATES = [
    "1678-01-01",
    "2261-12-31 23:59:59",
    "2042-06-01",
    "2004-06-01",
    "2024-03-10 02:30:00",
    "1969-12-31T23:00:00",
]
_EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -1.0, math.nan, math.inf, -math.inf]
_ROOM_COUNTS = [
    None,
    "",
    "2",
    "3",
    "3",
    "3.0",
    " 4 ",
    "1e1",
    "-1",
    "+2",
    ".5",
    "2.",
    "three",
    "4+",
    "2,5",
    "1d",
    "NaN",
    "1e999",
]
_CITIES = [
    None,
    "",
    "Alder",
    "Alder",
    "Alder",
    "ALDER",
    " Alder ",
    "Peña",
    "PeÃ±a",
    "Peña",
    "Ã",
    "東京",
    "NA",
]
_OFFICES = [
    None,
    "Oak Realty",
    "Oak Realty",
    "oak  realty",
    'Elm "Homes", Inc.',
    "Fir\\Pine",
    "Yew",
    "Ash",
    "",
]
_ADDRESSES = [
    None,
    " ",
    "1 Main St",
    "1 Main St",
    "1 Main St",
    " 1  MAIN st ",
    *(f"{n} Hill Rd" for n in range(12)),
]
_REMARKS = [
    None,
    "",
    " ",
    "None",
    '"',
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines\r",
    "\n",
    "#1",
    "é" * 30,
]

_HEADER = (
    "ListingKey,PropertyType,PropertySubType,City,CountyOrParish,PostalCode,ListOfficeName,ListingContractDate,"
    "PurchaseContractDate,CloseDate,OriginalListPrice,ListPrice,ClosePrice,LivingArea,DaysOnMarket,Latitude,Longitude,"
    "BasementYN,PublicRemarks"
).split(",")


def _make_box_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


_GEOMETRIES = [
    {
        "type": "Polygon",
        "coordinates": [
            _make_box_ring(-118.5, 33.75, -118, 34.25),
            _make_box_ring(-118.375, 33.875, -118.125, 34.125),
        ],
    },
    {"type": "Polygon", "coordinates": [_make_box_ring(-118, 33.75, -117.5, 34.25)]},
    {
        "type": "Polygon",
        "coordinates": [
            [[-118.25, 34], [-118, 33.75], [-117.75, 34], [-118, 34.25], [-118.25, 34]]
        ],
    },
    {
        "type": "MultiPolygon",
        "coordinates": [
            [_make_box_ring(-118.01, 33.9, -117.9, 34.01)],
            [_make_box_ring(-117.7, 34.1, -117.6, 34.4)],
        ],
    },
    {
        "type": "Polygon",
        "coordinates": [
            [[x, y, 7.0] for x, y in _make_box_ring(-117.999, 33.99, -117.98, 34.02)]
        ],
    },
    {"type": "Point", "coordinates": [-118, 34]},
    None,
]
_DISTRICT_NAMES = ["Lake", "East", None, "East", "alder", "Dot", "Nowhere"]


def _random_record(rng: random.Random, row_id: int) -> dict:
    exported_at = rng.choice(_EXPORT_TIMES)

    def random_number(*typical_values: float) -> float | None:
        return rng.choice(_EDGE_CASE_NUMBERS if rng.random() < 0.12 else typical_values)

    def random_date(*days_before_export: int) -> str | None:
        if rng.random() < 0.15:
            return rng.choice(_INVALID_DATES + _EDGE_CASE_DATES * 2)
        timestamp = exported_at - timedelta(days=rng.choice(days_before_export))
        return timestamp.strftime(
            rng.choice(
                ["%Y-%m-%d", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT01:00:00"]
            )
        )

    latitude, longitude = rng.choice(
        [
            (34.001, -117.99),
            (34 + rng.randint(-4, 4) / 512, -117.99 + rng.randint(-4, 4) / 512),
            (34 + rng.randint(-5, 5) / 16, -118 + rng.randint(-9, 9) / 16),
            (
                rng.choice([34.27, 34.3, 32.0, 42.0, 43.0, -118.0]),
                rng.choice([-118.2, -125.0, -114.0, 118.0]),
            ),
        ]
    )
    record = {
        "row_id": row_id,
        "exported_at": exported_at,
        "listing_key": rng.choice([None, 7, 7, 7, *rng.sample(range(-5, 150), 6)]),
        "mls_status": rng.choice(
            [
                None,
                "Active",
                "Active",
                "Pending",
                "Closed",
                "Closed",
                "Expired",
                "active",
            ]
        ),
        "property_type": rng.choice(
            [None, "residential", "Land", *["Residential"] * 17]
        ),
        "property_sub_type": rng.choice([None, "Cabin", *["Condominium"] * 5]),
        "unparsed_address": rng.choice(_ADDRESSES),
        "city": rng.choice(_CITIES),
        "county_or_parish": rng.choice([None, "South", *["North"] * 5]),
        "postal_code": rng.choice([None, "02747", "90001-1234", *["90001"] * 4]),
        "mls_area_major": rng.choice([None, "1 - Hills", "2 - Coast"]),
        "list_office_name": rng.choice(_OFFICES),
        "buyer_office_name": rng.choice(_OFFICES),
        "listing_contract_date": random_date(10, 40, 41, 71, 100, 130),
        "purchase_contract_date": random_date(10, 25, 40),
        "close_date": random_date(-1, 0, 3, 10, 25, 90, 91),
        "contract_status_change_date": random_date(0, 10, 60),
        "original_list_price": random_number(400_000.0, 512_000.0, 640_000.0),
        "list_price": random_number(400_000.0, 500_000.0),
        "close_price": random_number(
            99_999.0,
            400_000.0,
            500_000.0,
            500_001.0,
            float(rng.randint(300_000, 700_000)),
            5e8,
        ),
        "living_area": random_number(
            800.0, 1000.0, 1250.0, float(rng.randint(700, 1500)), 90_000.0
        ),
        "lot_size_acres": random_number(0.125, 0.25, 2.0),
        "year_built": random_number(1950.0, 1990.0, float(rng.randint(1900, 2020))),
        "days_on_market": random_number(0.0, 0.5, 1.0, 10.0, 29.75, 30.0, 31.0, 4000.0),
        "bedrooms_total": rng.choice(_ROOM_COUNTS),
        "bathrooms_total_integer": rng.choice(_ROOM_COUNTS),
        "latitude": random_number(latitude),
        "longitude": random_number(longitude),
        "waterfront_yn": rng.choice([None, None, "", "True"]),
        "basement_yn": rng.choice([None, "True", "False"]),
        "below_grade_finished_area": random_number(400.0),
        "public_remarks": rng.choice(_REMARKS),
    }
    duplicate_column_values = {
        "property_type": "Land",
        "close_date": "2025-01-01",
        "living_area": math.nan,
        "days_on_market": 5.0,
    }
    return record | {
        f"{name}_1": rng.choice([record[name], record[name], None, alternate])
        for name, alternate in duplicate_column_values.items()
    }


def _random_records(rng: random.Random, count: int) -> list[dict]:
    row_ids = rng.sample(range(-50, 10**6), count)
    records = [_random_record(rng, row_id) for row_id in row_ids[20:]]
    return records + [
        rng.choice(records) | {"row_id": row_id} for row_id in row_ids[:20]
    ]


def _random_csv_line(rng: random.Random, header: list[str]) -> bytes:
    values_by_header = {
        name.replace("_", ""): value for name, value in _random_record(rng, 0).items()
    }
    values_by_header["listingkey"] = rng.choice([None, "007", *range(6)])
    fields = []
    for name in header[: rng.choice([0, 3, *[len(header)] * 12])]:
        value = (
            values_by_header.get(name.lower())
            if rng.random() > 0.04
            else rng.choice(["N/A", "null", "1,200", "$5", "call"])
        )
        text = "" if value is None else str(value)
        needs_quotes = (
            any(character in text for character in ',"\r\n') or rng.random() < 0.1
        )
        fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
    return ",".join(fields).encode("latin-1", "replace")


def _random_export_tables(rng: random.Random) -> dict[str, list[dict]]:
    row_counts = {
        "Listing202401.csv": 25,
        "Listing202402.csv": 0,
        "Listing202403.csv": 8,
        "Listing202403_filled.csv": 0,
        "Listing202605.csv": 8,
        "Listing202605_filled.csv": 8,
        "Listing202401.csv.bak": 3,
        "Sold202312.csv": 3,
        "Sold202401.csv": 30,
        "Sold202401_filled.csv": 60,
        "Sold202402_filled.csv": 8,
        "Sold202606.csv": 25,
        "Sold202402 (1).csv": 3,
        "sold202403.csv": 3,
    }
    files, records = [], []
    for file_name, row_count in row_counts.items():
        header = [
            *_HEADER,
            *rng.choices(["City", "LivingArea", "Stories"], k=rng.randint(0, 3)),
        ]
        rng.shuffle(header)
        if file_name.endswith("202606.csv"):
            header.remove("Latitude")
        delivered_at = datetime(2026, rng.choice([4, 6, 7]), 1)
        files.append(
            {
                "file_name": file_name,
                "delivered_at": delivered_at,
                "header_line": ",".join(header),
            }
        )
        records += [
            {"file_name": file_name, "record_bytes": _random_csv_line(rng, header)}
            for _ in range(row_count)
        ]
    records.append(
        {"file_name": "Sold202405.csv", "record_bytes": _random_csv_line(rng, _HEADER)}
    )
    record_ids = rng.sample(range(10**4), len(records))
    return {
        "export_files": files,
        "export_records": [
            record | {"record_id": record_id}
            for record, record_id in zip(records, record_ids)
        ],
    }


def _to_mercator(coordinates: list) -> list:
    """Project to Web Mercator with a small offset, so no property lies within reprojection error of a boundary."""
    if isinstance(coordinates[0], list):
        return [_to_mercator(part) for part in coordinates]
    lon_rad = math.radians(coordinates[0] + 0.01234)
    lat_rad = math.radians(coordinates[1] + 0.00567)
    return [6378137 * lon_rad, 6378137 * math.asinh(math.tan(lat_rad))]


def _boundary_files() -> list[dict]:
    def make_geojson(
        make_properties,
        crs: str | None = None,
        transform=lambda coordinates: coordinates,
    ) -> str:
        features = [
            {
                "type": "Feature",
                "properties": make_properties(name) if name else None,
                "geometry": geometry
                and geometry | {"coordinates": transform(geometry["coordinates"])},
            }
            for name, geometry in zip(_DISTRICT_NAMES, _GEOMETRIES)
        ]
        crs_member = (
            {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
        )
        return json.dumps(
            {"type": "FeatureCollection", "features": features, **crs_member}, indent=1
        )

    geojson_by_file = {
        "districts_2023.geojson": make_geojson(
            lambda name: {"DISTRICTNA": name.title()}, "EPSG:3857", _to_mercator
        ),
        "districts_2022.geojson": make_geojson(
            lambda name: {"NAME": "x"} | ({"District": name} if name < "F" else {})
        ),
        "districts_2021.geojson": make_geojson(
            lambda name: {"Number": len(name), "Name": name}, "urn:ogc:CRS84"
        ),
        "districts_2020.geojson": make_geojson(
            lambda name: {"NAME": name}, "EPSG:3310"
        ),
        "districts_2019.geojson": make_geojson(lambda name: {"NAME": name})[:-40],
        "districts_2018.geojson": json.dumps(_GEOMETRIES[0]),
        "districts_2017.geojson": json.dumps(
            {"type": "FeatureCollection", "features": []}
        ),
    }
    return [
        {"file_name": name, "geojson": text} for name, text in geojson_by_file.items()
    ]


def write_edge_case_warehouse(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    weeks = [date(2023, 10, 5) + timedelta(weeks=n) for n in range(130)]
    rates = [
        0.0 if week.month == 7 else rng.choice([None, math.nan, 6.0, 6.25, 6.87, 7.5])
        for week in weeks
    ]
    geometries = [geometry and json.dumps(geometry) for geometry in _GEOMETRIES] + [
        '{"type": "Polygon", "coord'
    ]
    return write_warehouse(
        output_dir,
        mls_listings=_random_records(rng, 400),
        mls_sold=_random_records(rng, 300),
        mortgage_rates=[
            {"observation_date": week, "rate_30yr_fixed": rate}
            for week, rate in zip(weeks, rates)
            if week.month != 12
        ],
        school_districts=[
            {
                "district_id": 90 - n,
                "district_name": name,
                "district_type": "Unified",
                "geometry_json": geometry,
            }
            for n, (name, geometry) in enumerate(
                zip([*_DISTRICT_NAMES, "Cut off"], geometries)
            )
        ],
        boundary_files=_boundary_files(),
        **_random_export_tables(rng),
    )
