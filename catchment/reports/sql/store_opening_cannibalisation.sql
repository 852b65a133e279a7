-- uses: silver_stores, silver_pos
WITH lines AS (
    SELECT
        store_id, key_of(county) AS county_key, nullif(customer_id, 'ANONYMOUS') AS customer_id,
        transaction_date::DATE AS day, final_price_kes AS amount
    FROM silver_pos JOIN silver_stores USING (store_id)
    WHERE day BETWEEN DATE '2023-01-02' AND DATE '2025-12-31' AND county_key <> ''
),
firsts AS (SELECT store_id, county_key, min(day) AS first_day FROM lines GROUP BY ALL),
pairs AS (
    SELECT
        n.store_id AS new_store_id, o.store_id AS older_store_id, n.first_day AS first_sale_date,
        unnest([n.store_id, o.store_id]) AS store_id
    FROM firsts AS n JOIN firsts AS o USING (county_key)
    WHERE o.first_day <= n.first_day - 90 AND n.first_day <= DATE '2025-10-03'
),
around AS (
    SELECT
        *,
        store_id = older_store_id AND day < first_sale_date AS old_before,
        store_id = older_store_id AND day >= first_sale_date AS old_after
    FROM pairs JOIN lines USING (store_id)
    WHERE day - first_sale_date BETWEEN -90 AND 89
),
customers AS (
    SELECT
        new_store_id, older_store_id, first_sale_date, customer_id,
        sum(amount) FILTER (old_before) AS spent_before,
        sum(amount) FILTER (old_after) AS spent_after,
        bool_or(old_before) AND bool_or(store_id = new_store_id) AS shared,
        bool_or(old_after) AS stayed
    FROM around
    GROUP BY ALL
)
SELECT
    new_store_id, older_store_id, first_sale_date,
    coalesce(sum(spent_before), 0) AS revenue_before_kes,
    coalesce(sum(spent_after), 0) AS revenue_after_kes,
    100 * (revenue_after_kes - revenue_before_kes) / nullif(revenue_before_kes, 0) AS change_pct,
    count(customer_id) FILTER (shared) AS shared_customers,
    count(customer_id) FILTER (shared AND NOT stayed) AS lost_customers
FROM customers
GROUP BY new_store_id, older_store_id, first_sale_date
