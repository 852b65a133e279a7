-- uses: gold_store_performance
WITH lists (list_name, store_id, position) AS (
    SELECT 'most_efficient', store_id,
        row_number() OVER (ORDER BY efficiency_score DESC, revenue_per_sqm DESC, store_id) AS place
    FROM gold_store_performance
    QUALIFY place <= 10
    UNION ALL
    SELECT 'cannibalization', store_id,
        row_number() OVER (ORDER BY key_of(county), vs_county_average, store_id)
    FROM gold_store_performance
    WHERE cannibalization_risk = 1
    UNION ALL
    SELECT 'newest', store_id, row_number() OVER (ORDER BY opening_date DESC, store_id)
    FROM gold_store_performance
)
SELECT
    list_name, store_id, position::INTEGER AS position, store_name, county, efficiency_score,
    revenue_per_sqm, vs_county_average, competitors_in_county, total_revenue_kes, opening_date,
    opening_date + 2 AS first_transaction_estimate
FROM lists JOIN gold_store_performance USING (store_id)
