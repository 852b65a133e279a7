-- uses: gold_market_gap
SELECT
    summary_by, group_value,
    count(*) AS county_count,
    sum(overserved_flag)::BIGINT AS overserved_counties,
    avg(market_saturation) AS avg_saturation,
    sum(estimated_new_stores_needed)::BIGINT AS total_new_stores_needed,
    sum(revenue_opportunity_kes::DECIMAL(38, 4))::DOUBLE AS total_revenue_opportunity
FROM gold_market_gap
UNPIVOT (group_value FOR summary_by IN (recommended_action, competitive_intensity))
GROUP BY ALL
