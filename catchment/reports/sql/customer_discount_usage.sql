-- uses: silver_pos
SELECT
    customer_id,
    count(*) AS line_count,
    count(*) FILTER (discount_kes > 0) / count(*) AS discount_usage_ratio,
    avg(discount_kes / total_price_kes) FILTER (total_price_kes <> 0) AS avg_discount_rate,
    sum(discount_kes) AS total_discount_kes
FROM silver_pos
WHERE customer_id <> 'ANONYMOUS'
GROUP BY ALL
