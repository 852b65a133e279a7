-- uses: store_sales_profile, silver_pos, gold_customer_value, county_rivals
WITH quality AS (
    SELECT store_id, avg(customer_value_score) AS score, avg(premium_customer_flag) AS premium
    FROM silver_pos JOIN gold_customer_value USING (customer_id)
    GROUP BY ALL
),
peers AS (
    SELECT key_of(county) AS peer_county, avg(total_revenue_kes) AS peer_mean
    FROM store_sales_profile
    WHERE NOT is_blank(county)
    GROUP BY ALL
),
benchmark AS (
    SELECT quantile_cont(revenue_per_sqm, 0.9) FROM store_sales_profile WHERE revenue_per_sqm > 0
)
SELECT
    profile.*,
    coalesce(score, 0) AS avg_customer_value,
    coalesce(premium, 0) AS premium_customer_ratio,
    coalesce(rival_stores, 0) AS competitors_in_county,
    coalesce(mean_size, 0) AS avg_competitor_size,
    if(total_revenue_kes > 1000000, 'High', if(total_revenue_kes > 500000, 'Medium', 'Low'))
        AS revenue_tier,
    if(peer_mean > 0, round(100 * total_revenue_kes / peer_mean - 100, 11), 0) AS vs_county_average,
    if(revenue_per_sqm > 0, least(100 * revenue_per_sqm / (FROM benchmark), 100), 0)
        AS efficiency_score,
    (vs_county_average < -20)::INTEGER AS underperforming_flag,
    (vs_county_average < -10 AND competitors_in_county > 3)::INTEGER AS cannibalization_risk,
    (days_since_last_sale > 30 OR unique_customers < 10)::INTEGER AS at_risk_flag
FROM store_sales_profile AS profile
LEFT JOIN quality USING (store_id)
LEFT JOIN county_rivals ON county_key = key_of(county)
LEFT JOIN peers ON peer_county = key_of(county)
