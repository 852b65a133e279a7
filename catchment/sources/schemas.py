"""Explicit schemas for the raw extracts and silver tables. Schemas are never inferred."""

import re

from pyspark.sql.types import StringType, StructField, StructType


def _parse_column_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(field.split() for field in re.split(r",\s+", ddl.strip()))


RAW_COLUMNS = {
    "gis_counties_raw": _parse_column_names("""
        county_id county_name population_2023 population_density_psqkm area_sqkm poverty_rate
        unemployment_rate avg_household_income_kes urbanization_rate literacy_rate
        road_infrastructure_score public_transport_score internet_penetration
        commercial_rent_kes_psqm business_registration_days security_index tourist_arrivals_annual
        latitude longitude major_towns competitor_counts_json data_collection_date data_source
    """),
    "gis_locations_raw": _parse_column_names("""
        location_id county site_name latitude longitude visibility_score accessibility_score
        estimated_daily_traffic parking_capacity zoning property_size_sqm building_condition
        competition_within_1km complementary_businesses last_survey_date data_source
    """),
    "stores_raw": _parse_column_names("store_id store_name county format size_sqm"),
    "hr_raw": _parse_column_names("""
        employee_id first_name last_name gender county town hiredate department job_title
        education_level salary performance_rating overtime store_id shift shift_hours birthdate
        termdate data_source extracted_date record_version
    """),
    "crm_raw": _parse_column_names("""
        customer_id first_name last_name gender phone email county area customer_segment
        registration_date customer_status last_purchase_date purchase_frequency_monthly
        avg_transaction_value_kes lifetime_value_kes preferred_store_format
        communication_preferences feedback_score data_source extracted_date record_version
    """),
    "pos_raw": _parse_column_names("""
        transaction_id transaction_date store_id store_county store_format customer_id line_item_id
        product_id product_name category subcategory brand unit_price_kes quantity total_price_kes
        discount_kes final_price_kes payment_method staff_id shift data_source extracted_timestamp
    """),
    "products_raw": _parse_column_names("""
        product_id product_name category subcategory brand supplier unit_cost_kes retail_price_kes
        margin_percentage stock_level reorder_point seasonality popularity_score data_source
        extracted_date
    """),
    "competitors_raw": _parse_column_names("""
        competitor_id competitor_name competitor_type year_founded total_stores
        estimated_market_share avg_store_revenue_kes_monthly positioning target_demographic
        pricing_index store_formats key_strengths key_weaknesses last_updated data_source
    """),
    "competitor_stores_raw": _parse_column_names("""
        store_id competitor_id competitor_name county town store_size_sqm store_format opening_date
        estimated_monthly_revenue_kes estimated_daily_customers location_score parking_available
        has_delivery last_verified data_source
    """),
    "economic_raw": _parse_column_names("""
        county year_month year month gdp_growth_rate inflation_rate unemployment_rate
        consumer_confidence_index retail_sales_index business_confidence_index
        new_business_registrations commercial_rent_growth retail_vacancy_rate avg_fuel_price_kes
        usd_kes_exchange_rate data_collection_date data_source
    """),
    "employee_shifts_raw": _parse_column_names("""
        shift_id employee_id store_id shift_date shift_type start_time end_time hours_worked
        overtime_hours data_source extracted_date
    """),
}

# Coordinates of company stores, competitor stores and towns, kept outside bronze, silver and gold.
MAP_SCHEMAS = {
    "store_register_raw": """store_id string, latitude string, longitude string,
        opening_date string, closing_date string, data_source string""",
    "competitor_positions_raw": """store_id string, latitude string, longitude string,
        data_source string""",
    "gis_towns_raw": """town_id bigint, county string, town string, population_2023 string,
        latitude string, longitude string, data_source string""",
}

# Lines of delivered CSV files that have not been loaded yet; line 1 of each file is its header.
DELIVERED_LINES_SCHEMA = (
    "file_name string, line_no bigint, feed string, line_text string"
)

SILVER_COLUMNS = {
    "pos": _parse_column_types("""
        transaction_id string, transaction_date timestamp_ntz, store_id string, store_county string,
        store_format string, customer_id string, line_item_id string, product_id string,
        category string, subcategory string, product_name string, unit_price_kes decimal(18,2),
        quantity int, total_price_kes decimal(18,2), discount_kes decimal(18,2),
        final_price_kes decimal(18,2), payment_method string, staff_id string, shift string,
        data_source string, extracted_timestamp string
    """),
    "crm": _parse_column_types("""
        customer_id string, first_name string, last_name string, gender string, phone string,
        email string, county string, area string, customer_segment string, registration_date date,
        customer_status string, last_purchase_date date, purchase_frequency_monthly int,
        avg_transaction_value_kes decimal(18,2), lifetime_value_kes decimal(18,2),
        preferred_store_format string, communication_preferences string,
        feedback_score decimal(3,1), data_source string, extracted_date date, record_version int
    """),
    "products": _parse_column_types("""
        product_id string, product_name string, category string, subcategory string, brand string,
        supplier string, unit_cost_kes decimal(18,2), retail_price_kes decimal(18,2),
        margin_percentage decimal(5,2), stock_level int, reorder_point int, seasonality string,
        popularity_score decimal(5,2), data_source string, extracted_date date
    """),
    "hr": _parse_column_types("""
        employee_id string, first_name string, last_name string, gender string, county string,
        town string, hiredate date, department string, job_title string, education_level string,
        salary decimal(18,2), performance_rating decimal(3,1), overtime decimal(18,2),
        store_id string, shift string, shift_hours decimal(5,2), birthdate date, termdate date,
        data_source string, extracted_date date, record_version int
    """),
    "stores": _parse_column_types(
        "store_id string, store_name string, county string, format string, size_sqm int"
    ),
    "gis_counties": _parse_column_types("""
        county_id string, county_name string, population_2023 int, area_sqkm decimal(18,2),
        population_density_psqkm decimal(18,2), poverty_rate decimal(5,2),
        unemployment_rate decimal(5,2), avg_household_income_kes decimal(18,2),
        urbanization_rate decimal(5,2), literacy_rate decimal(5,2),
        road_infrastructure_score decimal(3,1), public_transport_score decimal(3,1),
        internet_penetration decimal(5,2), commercial_rent_kes_psqm decimal(18,2),
        business_registration_days int, security_index decimal(3,1),
        tourist_arrivals_annual bigint, latitude decimal(10,6), longitude decimal(10,6),
        major_towns string, competitor_counts_json string
    """),
    "gis_locations": _parse_column_types("""
        location_id string, county string, site_name string, latitude decimal(10,6),
        longitude decimal(10,6), visibility_score int, accessibility_score int,
        estimated_daily_traffic int, parking_capacity int, zoning string,
        property_size_sqm decimal(18,2), building_condition string, competition_within_1km int,
        complementary_businesses string, last_survey_date date, data_source string
    """),
    "economic": _parse_column_types("""
        county string, year_month string, year int, month int, gdp_growth_rate decimal(5,2),
        inflation_rate decimal(5,2), unemployment_rate decimal(5,2),
        consumer_confidence_index decimal(5,2), retail_sales_index decimal(5,2),
        business_confidence_index decimal(5,2), new_business_registrations int,
        commercial_rent_growth decimal(5,2), retail_vacancy_rate decimal(5,2),
        avg_fuel_price_kes decimal(18,2), usd_kes_exchange_rate decimal(18,2),
        data_collection_date date, data_source string
    """),
    "competitors": _parse_column_types("""
        competitor_id string, competitor_name string, competitor_type string, year_founded int,
        total_stores int, estimated_market_share decimal(5,2),
        avg_store_revenue_kes_monthly decimal(18,2), positioning string, target_demographic string,
        pricing_index decimal(5,2), store_formats string, key_strengths string,
        key_weaknesses string, last_updated date, data_source string
    """),
    "competitor_stores": _parse_column_types("""
        store_id string, competitor_id string, county string, town string, store_size_sqm int,
        store_format string, opening_date date, estimated_monthly_revenue_kes decimal(18,2),
        estimated_daily_customers int, location_score int, parking_available string,
        has_delivery string, last_verified date, data_source string
    """),
}


def get_raw_table_name(silver_table: str) -> str:
    """Return the name of a silver table's bronze source table."""
    return f"{silver_table}_raw"


def get_raw_schema(table: str) -> StructType:
    """Return the all-string schema shared by a raw extract and its bronze table."""
    return StructType([StructField(name, StringType()) for name in RAW_COLUMNS[table]])
