-- uses: silver_stores, silver_pos
WITH totals AS (
    SELECT
        s.store_id, store_name, county, format, size_sqm,
        count(line_item_id) AS line_count,
        count(DISTINCT customer_id) AS unique_customers,
        coalesce(sum(final_price_kes), 0) AS total_revenue_kes,
        avg(final_price_kes) AS avg_transaction_kes,
        total_revenue_kes / size_sqm AS revenue_per_sqm,
        unique_customers / size_sqm AS customers_per_sqm
    FROM silver_stores AS s
    LEFT JOIN silver_pos AS p
        ON p.store_id = s.store_id
        AND transaction_date::DATE BETWEEN DATE '2025-09-30' AND DATE '2025-12-31'
    GROUP BY s.store_id, store_name, county, format, size_sqm
)
SELECT
    *,
    size_sqm IS NOT NULL AND row_number() OVER (ORDER BY revenue_per_sqm DESC, store_id) <= 15
        AS is_best,
    size_sqm IS NOT NULL AND row_number() OVER (ORDER BY revenue_per_sqm, store_id) <= 15
        AS is_worst
FROM totals
