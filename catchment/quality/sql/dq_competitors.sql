-- uses: silver_competitor_stores, silver_competitors
WITH stores (layer, given, revenue, size) AS (
    SELECT 'bronze', estimated_monthly_revenue_kes IS NOT NULL,
        as_money(estimated_monthly_revenue_kes), nullif(as_int(store_size_sqm), 0)
    FROM competitor_stores_raw
    UNION ALL
    SELECT 'silver', true, estimated_monthly_revenue_kes, nullif(store_size_sqm, 0)
    FROM silver_competitor_stores
),
chains (layer, name, kind, uncounted, shareless) AS (
    SELECT 'bronze', competitor_name, competitor_type,
        total_stores IS NULL OR as_int(total_stores) <= 0, estimated_market_share IS NULL
    FROM competitors_raw
    UNION ALL
    SELECT 'silver', competitor_name, competitor_type,
        total_stores IS NULL OR total_stores <= 0, estimated_market_share IS NULL
    FROM silver_competitors
),
store_findings AS (
    SELECT
        layer,
        count(*) FILTER (given) AS stores_with_revenue_data,
        avg(revenue) AS avg_monthly_revenue,
        avg(revenue / size) AS avg_revenue_per_sqm,
        min(revenue / size) AS min_revenue_per_sqm,
        max(revenue / size) AS max_revenue_per_sqm,
        count(*) FILTER (revenue / size NOT BETWEEN 1000 AND 50000) AS extreme_outliers,
        count(*) FILTER (revenue / size NOT BETWEEN 2000 AND 30000) AS potential_outliers,
        if(extreme_outliers > 0, 'HIGH', if(potential_outliers > 0, 'MEDIUM', 'LOW'))
            AS revenue_severity
    FROM stores
    GROUP BY layer
),
chain_findings AS (
    SELECT
        layer,
        count(*) AS total_competitors,
        count(*) FILTER (is_blank(name)) AS missing_names,
        count(*) FILTER (is_blank(kind)) AS missing_types,
        count(*) FILTER (uncounted) AS missing_store_counts,
        count(*) FILTER (shareless) AS missing_market_share,
        if(missing_names + missing_types > 0, 'MEDIUM', 'LOW') AS profile_severity
    FROM chains
    GROUP BY layer
)
SELECT * FROM store_findings JOIN chain_findings USING (layer)
