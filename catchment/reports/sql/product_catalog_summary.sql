-- uses: typed_products, silver_pos
WITH taken AS (SELECT DISTINCT * FROM typed_products WHERE has_category)
SELECT
    category,
    count(*) AS product_rows,
    avg(unit_cost_kes) AS avg_unit_cost_kes,
    avg(retail_price_kes) AS avg_retail_price_kes,
    avg(margin_percentage) AS avg_margin_percentage,
    avg(stock_level) AS avg_stock_level,
    sum(stock_level) * avg_retail_price_kes AS inventory_value_kes,
    (SELECT sum(stock_level) * avg(retail_price_kes) FROM taken) AS total_inventory_value_kes,
    count(DISTINCT product_id) AS products,
    count(DISTINCT product_id) FILTER (has_sold) AS products_sold,
    100 * products_sold / products AS coverage_pct
FROM (SELECT *, product_id IN (SELECT product_id FROM silver_pos) AS has_sold FROM taken)
GROUP BY category
