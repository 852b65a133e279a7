WITH months AS (
    SELECT
        *,
        as_rate(gdp_growth_rate) AS growth,
        as_rate(inflation_rate) AS inflation,
        as_rate(unemployment_rate) AS unemployment
    FROM economic_raw AS raw
    WHERE NOT is_blank(county)
    QUALIFY row_number() OVER (
        PARTITION BY key_of(county), year_month
        ORDER BY as_date(data_collection_date) DESC, raw) = 1
)
SELECT
    sentence_case(county) AS county, year_month,
    coalesce(as_int(year), 0) AS year,
    coalesce(as_int(month), 0) AS month,
    -- Means are taken in hundredths, where a half is an exact double.
    coalesce(growth, round(avg((growth * 100)::BIGINT) OVER earlier) / 100, 0)::DECIMAL(5, 2)
        AS gdp_growth_rate,
    coalesce(inflation, round(avg((inflation * 100)::BIGINT) OVER earlier) / 100, 0)::DECIMAL(5, 2)
        AS inflation_rate,
    coalesce(
        unemployment, round(avg((unemployment * 100)::BIGINT) OVER earlier) / 100, 0
    )::DECIMAL(5, 2) AS unemployment_rate,
    coalesce(as_rate(consumer_confidence_index), 0.0) AS consumer_confidence_index,
    coalesce(as_rate(retail_sales_index), 0.0) AS retail_sales_index,
    coalesce(as_rate(business_confidence_index), 0.0) AS business_confidence_index,
    greatest(as_int(new_business_registrations), 0) AS new_business_registrations,
    coalesce(as_rate(commercial_rent_growth), 0.0) AS commercial_rent_growth,
    coalesce(as_rate(retail_vacancy_rate), 0.0) AS retail_vacancy_rate,
    coalesce(as_money(avg_fuel_price_kes), 0) AS avg_fuel_price_kes,
    coalesce(as_money(usd_kes_exchange_rate), 0) AS usd_kes_exchange_rate,
    as_date(data_collection_date) AS data_collection_date,
    data_source
FROM months
WINDOW earlier AS (
    PARTITION BY key_of(months.county) ORDER BY year_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
