-- uses: county_master, county_monthly_sales, crm_segment_retention, economic_resilience
WITH measured AS (
    SELECT
        county_name, population::DOUBLE AS population, market_size_kes::DOUBLE AS market_size_kes,
        market_gap_score, infrastructure_composite, total_revenue_kes::DOUBLE AS total_revenue_kes,
        avg_transaction_value_kes, avg_ltv_kes, retention_rate, resilience_score,
        inflation_volatility
    FROM (SELECT *, nullif(key_of(county_name), '') AS county_key FROM county_master)
    LEFT JOIN (FROM county_monthly_sales WHERE is_latest_month) USING (county_key)
    LEFT JOIN (FROM crm_segment_retention WHERE level = 'county') USING (county_key)
    LEFT JOIN economic_resilience USING (county_key)
)
SELECT
    measure,
    row_number() OVER (PARTITION BY measure ORDER BY round(amount, 11) DESC, county_name)::INTEGER
        AS position,
    county_name, amount
FROM measured UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (county_name))))
QUALIFY position <= 10
