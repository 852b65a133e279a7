WITH typed AS (
    SELECT * REPLACE (
        as_int(year_founded) AS year_founded,
        as_int(total_stores) AS total_stores,
        as_rate(estimated_market_share) AS estimated_market_share,
        as_money(avg_store_revenue_kes_monthly) AS avg_store_revenue_kes_monthly,
        as_rate(pricing_index) AS pricing_index,
        as_date(last_updated) AS last_updated)
    FROM competitors_raw
)
SELECT t.*
FROM typed AS t JOIN competitors_raw AS r USING (competitor_id)
WHERE (t.year_founded IS NULL) = (r.year_founded IS NULL)
    AND (t.total_stores IS NULL) = (r.total_stores IS NULL)
    AND (t.estimated_market_share IS NULL) = (r.estimated_market_share IS NULL)
    AND (t.avg_store_revenue_kes_monthly IS NULL) = (r.avg_store_revenue_kes_monthly IS NULL)
    AND (t.pricing_index IS NULL) = (r.pricing_index IS NULL)
    AND (t.last_updated IS NULL) = (r.last_updated IS NULL)
