-- uses: gold_dim_county, silver_pos
WITH sales AS (
    SELECT nullif(key_of(store_county), '') AS county_key, sum(final_price_kes) AS revenue
    FROM silver_pos
    GROUP BY ALL
),
counties AS (
    SELECT
        *,
        if(population_2023 > 0, population_2023::BIGINT, NULL) AS people,
        avg_household_income_kes::DECIMAL(38, 2) * population_2023 * 0.05 AS potential
    FROM gold_dim_county
)
SELECT
    county_name, population_2023, avg_household_income_kes, store_count, competitor_density,
    total_customers,
    coalesce(revenue, 0) AS current_revenue_kes,
    coalesce(store_count * 100000 / people, 0) AS stores_per_100k,
    coalesce(competitor_density * 100000 / people, 0) AS competitors_per_100k,
    coalesce(total_customers * 100 / people, 0) AS customer_penetration_rate,
    greatest(2 - stores_per_100k, 0) AS store_coverage_gap,
    coalesce((3 * people - 10 * total_customers) // 10, 0) AS customer_penetration_gap,
    (potential - current_revenue_kes)::DOUBLE AS revenue_gap_kes,
    potential::DOUBLE AS estimated_market_potential_kes,
    if(competitor_density = 0, 'Low', if(competitor_density <= store_count, 'Moderate', 'High'))
        AS competitive_intensity,
    -- Twenty points for each step of stores per 100,000 people that the county exceeds.
    20 * len([step FOR step IN [0, 1, 2, 3, 5] IF store_count * 100000 > step * people])::INTEGER
        AS market_saturation,
    ceil(round(store_coverage_gap * population_2023 / 100000, 9))::BIGINT
        AS estimated_new_stores_needed
FROM counties LEFT JOIN sales ON county_key = key_of(county_name)
