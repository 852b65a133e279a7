-- uses: basket_products
WITH RECURSIVE found (transaction_id, members, baskets, all_baskets) AS (
    SELECT transaction_id, [product_id], product_baskets, all_baskets
    FROM basket_products
    WHERE product_baskets >= greatest(5, all_baskets / 2000)
    UNION ALL
    SELECT
        transaction_id,
        list_append(members, product_id) AS grown,
        count(*) OVER (PARTITION BY grown) AS together,
        all_baskets
    FROM found JOIN basket_products USING (transaction_id, all_baskets)
    WHERE product_id > members[-1]
    QUALIFY together >= greatest(5, all_baskets / 2000)
)
SELECT DISTINCT
    array_to_string(members, '|') AS product_set,
    len(members)::INTEGER AS set_size,
    baskets,
    baskets / all_baskets AS support
FROM found
WHERE len(members) > 1
