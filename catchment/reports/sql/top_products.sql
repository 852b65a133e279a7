-- uses: silver_pos, silver_products
WITH sold AS (
    SELECT product_id, count(*) AS line_count FROM silver_pos
    WHERE product_id IS NOT NULL GROUP BY ALL
),
names AS (SELECT product_id, min(product_name) AS name FROM silver_products GROUP BY ALL)
SELECT
    row_number() OVER (ORDER BY line_count DESC, product_id)::INTEGER AS position,
    product_id, coalesce(name, 'Generic Product') AS product_name, line_count
FROM sold LEFT JOIN names USING (product_id)
QUALIFY position <= 10
