-- uses: silver_competitor_stores
SELECT
    key_of(county) AS county_key,
    count(*) AS rival_stores,
    count(DISTINCT competitor_id) AS chains,
    avg(store_size_sqm) AS mean_size,
    avg(estimated_monthly_revenue_kes) AS mean_revenue,
    sum(estimated_monthly_revenue_kes) AS rival_revenue
FROM silver_competitor_stores
GROUP BY ALL
