-- uses: keyed_counties, silver_stores, county_rivals, silver_economic
WITH own AS (SELECT key_of(county) AS county_key, count(*) AS stores FROM silver_stores GROUP BY 1),
newest AS (
    SELECT *, key_of(county) AS county_key FROM silver_economic
    WHERE year_month = (SELECT max(year_month) FROM silver_economic)
),
scored AS (
    SELECT
        county_id, county_name, population_2023 AS population,
        avg_household_income_kes AS avg_household_income, urbanization_rate,
        coalesce(stores, 0) AS own_stores,
        coalesce(chains, 0) AS rival_chains,
        gdp_growth_rate, inflation_rate, retail_sales_index, consumer_confidence_index,
        retail_vacancy_rate,
        year_month IS NOT NULL AS has_economic_data,
        0.3 * (population / nullif(max(population) OVER (), 0)) + urbanization_rate / 500
            + 0.25 / (own_stores + 1) + 0.25 / (rival_chains + 1) AS market_gap_score,
        (0.4 * road_infrastructure_score + 0.3 * (public_transport_score + internet_penetration)
            )::DOUBLE AS composite
    FROM keyed_counties
    LEFT JOIN own USING (county_key)
    LEFT JOIN county_rivals USING (county_key)
    LEFT JOIN newest USING (county_key)
)
SELECT
    * EXCLUDE (composite),
    row_number() OVER (ORDER BY round(market_gap_score, 11) DESC, county_name)::INTEGER
        AS market_gap_rank,
    composite AS infrastructure_composite,
    avg_household_income::DECIMAL(38, 2) * population AS market_size_kes
FROM scored
