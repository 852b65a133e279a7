-- uses: silver_pos
WITH totals AS (
    SELECT
        key_of(store_county) AS county_key,
        year(transaction_date)::INTEGER AS year,
        month(transaction_date)::INTEGER AS month,
        count(DISTINCT customer_id) AS unique_customers,
        count(DISTINCT transaction_id) AS total_transactions,
        count(DISTINCT store_id) AS store_count,
        sum(final_price_kes) AS total_revenue_kes,
        avg(final_price_kes) AS avg_transaction_value_kes
    FROM silver_pos
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY year, month ORDER BY total_revenue_kes DESC, county_key)::INTEGER
        AS revenue_rank,
    row_number() OVER (
        PARTITION BY year, month ORDER BY round(avg_transaction_value_kes, 9) DESC, county_key
    )::INTEGER AS ticket_rank,
    ([year, month] = (SELECT max([year, month]) FROM totals WHERE year <= 2025)) IS TRUE
        AS is_latest_month
FROM totals
