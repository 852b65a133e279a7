-- uses: basket_products
SELECT
    a.product_id AS antecedent,
    b.product_id AS consequent,
    count(*) AS baskets_together,
    baskets_together / all_baskets AS support,
    baskets_together / a.product_baskets AS confidence,
    confidence * all_baskets / b.product_baskets AS lift
FROM basket_products AS a JOIN basket_products AS b USING (transaction_id, all_baskets)
WHERE a.product_id <> b.product_id
GROUP BY antecedent, consequent, a.product_baskets, b.product_baskets, all_baskets
HAVING baskets_together >= greatest(3, all_baskets / 10000)
