-- uses: typed_products
SELECT * EXCLUDE (has_category) FROM typed_products
