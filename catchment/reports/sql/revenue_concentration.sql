-- uses: gold_customer_value
WITH scoped (scope, county_key, spend) AS (
    SELECT 'county', key_of(primary_county), coalesce(total_spend_kes, 0) FROM gold_customer_value
    UNION ALL
    SELECT 'all', '', coalesce(total_spend_kes, 0) FROM gold_customer_value
)
SELECT
    scope, county_key,
    count(*) AS customers,
    (customers + 4) // 5 AS top_customers,
    sum(spend) AS total_spend_kes,
    list_sum(list(spend ORDER BY spend DESC)[:top_customers]) AS top_spend_kes,
    list(spend ORDER BY spend DESC)[top_customers] AS top_threshold_kes,
    top_spend_kes / nullif(total_spend_kes, 0) AS top_share
FROM scoped
GROUP BY scope, county_key
