-- uses: gold_customer_value, gold_dim_county, gold_store_performance, gold_store_monthly
-- uses: gold_location_scoring, gold_market_gap, gold_competitive_intensity
WITH totals (table_name, row_count, total) AS (
    SELECT 'customer_value', count(*), sum(customer_value_score)::DOUBLE FROM gold_customer_value
    UNION ALL SELECT 'dim_county', count(*), sum(final_location_score) FROM gold_dim_county
    UNION ALL
    SELECT 'store_performance', count(*), sum(efficiency_score) FROM gold_store_performance
    UNION ALL SELECT 'store_monthly', count(*), sum(monthly_revenue) FROM gold_store_monthly
    UNION ALL
    SELECT 'location_scoring', count(*), sum(overall_location_score) FROM gold_location_scoring
    UNION ALL SELECT 'market_gap', count(*), sum(opportunity_score) FROM gold_market_gap
    UNION ALL
    SELECT 'competitive_intensity', count(*), sum(competitive_intensity_score)
    FROM gold_competitive_intensity
)
SELECT table_name, row_count, coalesce(total, 0) AS control_total FROM totals
