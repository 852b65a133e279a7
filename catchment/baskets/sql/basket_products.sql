-- uses: silver_pos
-- The distinct products of each basket, with the number of baskets that hold each and of all.
SELECT
    *,
    count(*) OVER (PARTITION BY product_id) AS product_baskets,
    count(DISTINCT transaction_id) OVER () AS all_baskets
FROM (SELECT DISTINCT transaction_id, product_id FROM silver_pos WHERE product_id IS NOT NULL)
