-- uses: gold_customer_value
SELECT
    row_number() OVER (
        ORDER BY customer_value_score DESC, total_spend_kes DESC, customer_id)::INTEGER AS position,
    customer_id, primary_county, customer_value_score, value_tier, total_spend_kes,
    total_transactions
FROM gold_customer_value
QUALIFY position <= 10
