-- uses: silver_crm
WITH segments AS (
    SELECT
        'segment' AS level,
        key_of(county) AS county_key,
        coalesce(customer_segment, '') AS customer_segment,
        count(*) AS customers,
        count(*) FILTER (folded(customer_status) = 'active') AS active_customers,
        count(*) FILTER (folded(customer_status) = 'inactive') AS inactive_customers,
        avg(lifetime_value_kes) AS avg_ltv_kes,
        avg(purchase_frequency_monthly) AS avg_purchase_frequency,
        avg(avg_transaction_value_kes) AS avg_transaction_kes
    FROM silver_crm
    GROUP BY ALL
),
levels AS (
    SELECT * FROM segments
    UNION ALL
    SELECT
        'county', county_key, '*', sum(customers)::BIGINT, sum(active_customers)::BIGINT,
        sum(inactive_customers)::BIGINT, avg(avg_ltv_kes), avg(avg_purchase_frequency),
        avg(avg_transaction_kes)
    FROM segments
    GROUP BY ALL
)
SELECT
    *,
    100 * active_customers / nullif(active_customers + inactive_customers, 0) AS retention_rate,
    row_number() OVER (
        PARTITION BY level ORDER BY avg_ltv_kes DESC, county_key, customer_segment)::INTEGER
        AS ltv_rank
FROM levels
