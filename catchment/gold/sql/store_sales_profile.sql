-- uses: silver_pos, silver_stores
WITH sales AS (
    SELECT
        store_id,
        count(DISTINCT transaction_id) AS baskets,
        count(DISTINCT customer_id) AS customers,
        sum(final_price_kes) AS revenue,
        avg(final_price_kes) AS mean_line,
        max(transaction_date)::DATE AS last_day,
        sum(quantity) AS units
    FROM silver_pos
    WHERE customer_id <> 'ANONYMOUS'
    GROUP BY ALL
),
firsts AS (SELECT store_id, min(transaction_date)::DATE AS first_day FROM silver_pos GROUP BY ALL)
SELECT
    store_id, store_name, county, format AS store_format, size_sqm,
    first_day - 2 AS opening_date,
    baskets AS total_transactions,
    revenue AS total_revenue_kes,
    mean_line AS avg_transaction_value,
    revenue / baskets AS avg_basket_kes,
    customers AS unique_customers,
    last_day AS last_transaction_date,
    (DATE '2025-12-31' - last_day)::INTEGER AS days_since_last_sale,
    coalesce(revenue / size_sqm, 0) AS revenue_per_sqm,
    revenue / customers AS revenue_per_customer,
    units / baskets AS avg_items_per_transaction
FROM silver_stores JOIN sales USING (store_id) JOIN firsts USING (store_id)
