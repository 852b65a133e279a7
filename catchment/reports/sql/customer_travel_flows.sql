-- uses: silver_pos, silver_crm, keyed_counties
WITH flows AS (
    SELECT
        key_of(county) AS home_county,
        key_of(store_county) AS shop_county,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT transaction_id) AS transactions,
        coalesce(sum(final_price_kes), 0) AS revenue_kes
    FROM silver_pos JOIN silver_crm USING (customer_id)
    WHERE customer_id <> 'ANONYMOUS' AND home_county <> '' AND shop_county <> ''
    GROUP BY ALL
),
centres AS (
    SELECT county_key, radians(latitude) AS lat, radians(longitude) AS lon
    FROM keyed_counties
    WHERE wins_lookups
)
SELECT
    flows.*,
    revenue_kes / nullif(sum(revenue_kes) OVER (PARTITION BY home_county), 0) AS home_revenue_share,
    2 * 6371 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))
        AS distance_km
FROM flows
LEFT JOIN centres AS a ON a.county_key = home_county
LEFT JOIN centres AS b ON b.county_key = shop_county
