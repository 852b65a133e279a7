-- uses: silver_pos
SELECT
    category,
    sum(final_price_kes) AS revenue_kes,
    sum(quantity)::BIGINT AS units,
    count(DISTINCT transaction_id) AS transactions
FROM silver_pos
WHERE category IS NOT NULL
GROUP BY ALL
