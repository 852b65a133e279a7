-- uses: expansion_priority, expansion_scenarios, county_market_structure, gold_dim_county
-- uses: gold_store_monthly, silver_pos, silver_stores
WITH revenues AS (
    SELECT nullif(key_of(county), '') AS county_key, avg(monthly_revenue) AS revenue
    FROM gold_store_monthly
    WHERE year = 2025
    GROUP BY ALL
),
retention AS (
    SELECT
        nullif(key_of(county), '') AS county_key,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (
            customer_id IN (SELECT customer_id FROM silver_pos WHERE year(transaction_date) = 2025)
        ) AS retained
    FROM silver_pos JOIN silver_stores USING (store_id)
    WHERE year(transaction_date) = 2024 AND customer_id <> 'ANONYMOUS'
    GROUP BY ALL
)
SELECT
    county_name, tier,
    revenue AS monthly_revenue_per_store_kes,
    coalesce(customers, 0) AS customers_2024,
    coalesce(retained, 0) AS retained_customers,
    100 * retained / customers AS retention_pct,
    market_share_percentage, infrastructure_score, stable,
    if(revenue > 2000000, 1, 0) AS revenue_met,
    if(retention_pct > 70, 1, 0) AS retention_met,
    if(tier = 1, if(round(market_share_percentage, 11) > 15, 1, 0), NULL) AS share_met,
    if(round(infrastructure_score, 11) > 50, 1, 0) AS infrastructure_met,
    stable AND least(revenue_met, retention_met, share_met, infrastructure_met) = 1 AS on_track
FROM expansion_priority
JOIN expansion_scenarios USING (county_name)
LEFT JOIN county_market_structure USING (county_name)
LEFT JOIN gold_dim_county USING (county_name)
LEFT JOIN revenues ON revenues.county_key = key_of(county_name)
LEFT JOIN retention ON retention.county_key = key_of(county_name)
