-- uses: silver_economic
WITH scored AS (
    SELECT
        key_of(county) AS county_key,
        stddev_samp(inflation_rate) AS inflation_volatility,
        stddev_samp(unemployment_rate) AS unemployment_volatility,
        stddev_samp(consumer_confidence_index) AS confidence_volatility,
        avg(retail_sales_index) AS avg_retail_sales_index,
        avg(gdp_growth_rate) AS avg_gdp_growth,
        list_avg([
            1 - coalesce(inflation_volatility, 0) / 100,
            1 - coalesce(unemployment_volatility, 0) / 100,
            avg_retail_sales_index / 200,
            avg_gdp_growth / 10 + 0.5]) AS resilience_score
    FROM silver_economic
    GROUP BY county_key
)
SELECT
    *,
    row_number() OVER (ORDER BY round(resilience_score, 11) DESC, county_key)::INTEGER
        AS resilience_rank
FROM scored
