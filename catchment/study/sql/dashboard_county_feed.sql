-- uses: county_master, county_monthly_sales, silver_crm
WITH customers AS (
    SELECT
        key_of(county) AS county_key,
        count(*) AS total_customers,
        count(*) FILTER (folded(customer_status) = 'active') AS active_customers,
        avg(lifetime_value_kes) AS avg_ltv_kes,
        avg(purchase_frequency_monthly) AS avg_purchase_frequency
    FROM silver_crm
    GROUP BY ALL
),
scored AS (
    SELECT
        county_name, population, avg_household_income, own_stores, rival_chains, inflation_rate,
        retail_sales_index, market_gap_score, infrastructure_composite,
        total_revenue_kes, unique_customers, total_transactions,
        total_customers, active_customers, avg_ltv_kes, avg_purchase_frequency,
        0.4 * (avg_household_income / nullif(max(avg_household_income) OVER (), 0))
            + 0.35 * (population / nullif(max(population) OVER (), 0))
            + 0.25 / (rival_chains + 1) AS roi_potential_score,
        0.4 * roi_potential_score + 0.175 + infrastructure_composite / 400
            AS expansion_priority_score,
        0.90 * expansion_priority_score AS inflation_score,
        0.85 * expansion_priority_score AS income_score,
        rival_chains / (own_stores + 1) AS competition_ratio,
        round(expansion_priority_score, 11) AS score
    FROM county_master
    LEFT JOIN county_monthly_sales AS s
        ON s.county_key = nullif(key_of(county_name), '') AND s.year = 2025 AND s.month = 12
    LEFT JOIN customers AS c ON c.county_key = nullif(key_of(county_name), '')
)
SELECT
    * EXCLUDE (score),
    3 - (score >= median(score) OVER ())::INTEGER
        - (score >= quantile_cont(score, 0.75) OVER ())::INTEGER AS tier,
    row_number() OVER (ORDER BY score DESC, county_name)::INTEGER AS priority_rank
FROM scored
