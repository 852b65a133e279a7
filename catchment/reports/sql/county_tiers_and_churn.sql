-- uses: gold_customer_value
SELECT
    key_of(primary_county) AS county_key,
    count(*) AS total_customers,
    count(*) FILTER (value_tier = 'Platinum') AS platinum_customers,
    count(*) FILTER (value_tier = 'Gold') AS gold_customers,
    count(*) FILTER (value_tier = 'Silver') AS silver_customers,
    count(*) FILTER (value_tier = 'Bronze') AS bronze_customers,
    count(*) FILTER (churn_risk_flag = 1) AS at_risk_customers,
    avg(customer_value_score) AS avg_value_score,
    at_risk_customers > 10 AS churn_alert
FROM gold_customer_value
GROUP BY county_key
