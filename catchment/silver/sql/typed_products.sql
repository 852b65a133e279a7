-- The cleaned catalogue, and whether the source named each row's category.
SELECT
    coalesce(trimmed(product_id), 'UNKNOWN') AS product_id,
    coalesce(trimmed(product_name), 'Unknown') AS product_name,
    coalesce(trimmed(category), 'General') AS category,
    coalesce(trimmed(subcategory), 'General') AS subcategory,
    coalesce(trimmed(brand), 'Generic') AS brand,
    coalesce(trimmed(supplier), 'Unknown') AS supplier,
    least(greatest(any_size(unit_cost_kes), 0), 9999999999999999.99)::DECIMAL(18, 2)
        AS unit_cost_kes,
    least(greatest(any_size(retail_price_kes), 0), 9999999999999999.99)::DECIMAL(18, 2)
        AS retail_price_kes,
    least(greatest(coalesce(any_size(margin_percentage), 0), -999.99), 999.99)::DECIMAL(5, 2)
        AS margin_percentage,
    least(greatest(TRY_CAST(integer_text(stock_level) AS DOUBLE), 0), 2147483647)::INTEGER
        AS stock_level,
    least(greatest(TRY_CAST(integer_text(reorder_point) AS DOUBLE), 0), 2147483647)::INTEGER
        AS reorder_point,
    coalesce(trimmed(seasonality), 'Year-round') AS seasonality,
    least(greatest(any_size(popularity_score), 0), 100)::DECIMAL(5, 2) AS popularity_score,
    coalesce(trimmed(data_source), 'bronze.products_raw') AS data_source,
    coalesce(as_date(extracted_date), DATE '2025-12-31') AS extracted_date,
    raw.category IS NOT NULL AS has_category
FROM products_raw AS raw
WHERE coalesce(trimmed(raw.product_id), '') NOT ILIKE '%DUP'
