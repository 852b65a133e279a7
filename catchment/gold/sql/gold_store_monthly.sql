-- uses: silver_pos, silver_stores
SELECT
    store_id, store_name, format, county,
    year(transaction_date)::INTEGER AS year,
    month(transaction_date)::INTEGER AS month,
    count(DISTINCT transaction_id) AS transactions,
    sum(final_price_kes) AS monthly_revenue,
    avg(final_price_kes) AS avg_transaction_value,
    sum(quantity)::BIGINT AS units_sold,
    sum(final_price_kes) / any_value(size_sqm) AS revenue_per_sqm
FROM silver_pos JOIN silver_stores USING (store_id)
GROUP BY ALL
