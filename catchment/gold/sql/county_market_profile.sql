-- uses: keyed_counties, gold_customer_value, silver_stores, silver_competitor_stores
-- uses: silver_economic
WITH customers AS (
    SELECT
        key_of(primary_county) AS county_key,
        count(*) AS customers,
        avg(customer_value_score) AS score,
        avg((value_tier IN ('Platinum', 'Gold'))::INTEGER) AS premium,
        avg(churn_risk_flag) AS churning
    FROM gold_customer_value
    GROUP BY ALL
),
latest AS (
    SELECT *, key_of(county) AS county_key FROM silver_economic
    QUALIFY year_month = max(year_month) OVER (PARTITION BY county_key)
)
SELECT
    county_id, county_name,
    coalesce(customers, 0) AS total_customers,
    coalesce(score, 0) AS avg_customer_value_score,
    coalesce(premium, 0) AS high_value_customer_ratio,
    coalesce(churning, 0) AS churn_risk_ratio,
    store_count, competitor_density,
    if(population_2023 > 0, store_count * 100000 / population_2023, 0) AS store_density,
    if(store_count > 0, competitor_density / store_count, 0) AS market_saturation,
    latest.unemployment_rate AS latest_unemployment_rate,
    latest.inflation_rate AS latest_inflation_rate,
    latest.gdp_growth_rate AS latest_gdp_growth_rate,
    latest.retail_sales_index AS latest_retail_sales_index
FROM (
    SELECT
        *,
        (SELECT count(*) FROM silver_stores WHERE key_of(county) = county_key) AS store_count,
        (SELECT count(*) FROM silver_competitor_stores WHERE key_of(county) = county_key)
            AS competitor_density
    FROM keyed_counties
)
LEFT JOIN customers USING (county_key)
LEFT JOIN latest USING (county_key)
