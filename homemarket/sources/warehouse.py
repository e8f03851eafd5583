"""Schemas and readers for the warehouse, a folder with one Parquet table per input type, named ``{table}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.schema import LISTING, SOLD

# Union of the raw monthly exports. ``row_id`` is unique per table; ``listing_key`` is non-unique and nullable.
RECORD_SCHEMA = """
    row_id bigint, exported_at timestamp_ntz, listing_key bigint, mls_status string,
    property_type string, property_sub_type string,
    unparsed_address string, city string, county_or_parish string, postal_code string, mls_area_major string,
    list_office_name string, buyer_office_name string,
    listing_contract_date string, purchase_contract_date string, close_date string, contract_status_change_date string,
    original_list_price double, list_price double, close_price double,
    living_area double, lot_size_acres double, year_built double, days_on_market double,
    bedrooms_total string, bathrooms_total_integer string, latitude double, longitude double,
    waterfront_yn string, basement_yn string, below_grade_finished_area double, public_remarks string,
    above_grade_finished_area double, builder_name string, building_area_total double, business_type string,
    buyer_agency_compensation double, buyer_agency_compensation_type string, co_buyer_agent_first_name string,
    covered_spaces double, elementary_school_district string, fireplaces_total double, lot_size_dimensions string,
    middle_or_junior_school_district string, tax_annual_amount double, tax_year double,
    property_type_1 string, close_date_1 string, living_area_1 double, days_on_market_1 double"""

RECORD_TABLES = {LISTING: "mls_listings", SOLD: "mls_sold"}

TABLE_SCHEMAS = {
    "mls_listings": RECORD_SCHEMA,
    "mls_sold": RECORD_SCHEMA,
    "mortgage_rates": "observation_date date, rate_30yr_fixed double",
    "school_districts": "district_id bigint, district_name string, district_type string, geometry_json string",
    "export_files": "file_name string, delivered_at timestamp_ntz, header_line string",
    "export_records": "record_id bigint, file_name string, record_bytes binary",
    "boundary_files": "file_name string, geojson string",
}


def table_path(warehouse_path: str, table_name: str) -> str:
    return f"{warehouse_path.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, warehouse_path: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(warehouse_path, table_name)
    )
