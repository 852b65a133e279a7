-- uses: silver_pos, silver_crm
WITH purchases AS (
    SELECT
        customer_id,
        sum(final_price_kes) AS total_spend_kes,
        avg(final_price_kes) AS mean_line,
        count(DISTINCT transaction_id) AS total_transactions,
        (DATE '2025-12-31' - max(transaction_date)::DATE)::INTEGER AS days_since_last_purchase,
        count(*) FILTER (folded(payment_method) = 'm-pesa') / count(*) AS mpesa_ratio,
        count(*) FILTER (folded(payment_method) = 'cash') / count(*) AS cash_ratio,
        count(*) FILTER (folded(payment_method) = 'card') / count(*) AS card_ratio,
        2 * count(*) FILTER (discount_kes > 0) > count(*) AS mostly_discounted
    FROM silver_pos
    WHERE customer_id <> 'ANONYMOUS'
    GROUP BY ALL
),
scored AS (
    SELECT
        *,
        ntile(5) OVER (ORDER BY days_since_last_purchase DESC, customer_id)::INTEGER AS r,
        ntile(5) OVER (ORDER BY total_transactions, customer_id)::INTEGER AS f,
        ntile(5) OVER (ORDER BY total_spend_kes NULLS FIRST, customer_id)::INTEGER AS m
    FROM silver_crm JOIN purchases USING (customer_id)
)
SELECT
    customer_id, county AS primary_county, customer_segment, preferred_store_format,
    registration_date, total_spend_kes, mean_line AS avg_transaction_value_kes, lifetime_value_kes,
    total_transactions, purchase_frequency_monthly, days_since_last_purchase,
    date_diff('month', registration_date, DATE '2025-12-31')::INTEGER AS customer_tenure_months,
    feedback_score, mpesa_ratio, cash_ratio, card_ratio,
    r AS recency_score, f AS frequency_score, m AS monetary_score,
    6 * r + 6 * f + 8 * m AS customer_value_score,
    CASE
        WHEN r + f + m >= 13 THEN 'Platinum' WHEN r + f + m >= 10 THEN 'Gold'
        WHEN r + f + m >= 7 THEN 'Silver' ELSE 'Bronze'
    END AS value_tier,
    (days_since_last_purchase > 90)::INTEGER AS churn_risk_flag,
    (least(f, m) >= 4)::INTEGER AS high_value_flag,
    mostly_discounted::INTEGER AS discount_sensitive_flag,
    (r + f + m >= 10)::INTEGER AS premium_customer_flag
FROM scored
