-- uses: gold_store_performance
WITH grouped AS (
    SELECT 'format' AS summary_by, coalesce(store_format, '') AS group_value, *
    FROM gold_store_performance
    UNION ALL
    SELECT 'county', key_of(county), * FROM gold_store_performance
)
SELECT
    summary_by, group_value,
    count(*) AS store_count,
    sum(underperforming_flag)::BIGINT AS underperforming_stores,
    avg(revenue_per_sqm) AS avg_revenue_per_sqm,
    avg(efficiency_score) AS avg_efficiency
FROM grouped
GROUP BY ALL
HAVING summary_by = 'format' OR underperforming_stores > 0
