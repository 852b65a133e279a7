-- uses: county_coverage_gaps, gold_dim_county
WITH inputs AS (
    SELECT
        county_name, expansion_priority,
        round(market_attractiveness_score, 11) AS a,
        if(population_2023 > 0, 0.3 * population_2023 - total_customers, 0) AS g
    FROM gold_dim_county
)
SELECT
    gaps.*,
    a AS market_attractiveness_score,
    expansion_priority,
    15 * store_coverage_gap + a / 4 + if(g > 0, 3000 * g / population_2023, 0)
        + CASE competitive_intensity WHEN 'Low' THEN 15 WHEN 'Moderate' THEN 7.5 ELSE 0 END
        AS opportunity_score,
    CASE
        WHEN store_coverage_gap > 1 AND g > 10000 THEN 'High Priority - Open New Store'
        WHEN store_coverage_gap > 0.5 AND a > 70 THEN 'Medium Priority - Expand Existing'
        WHEN g > 5000 AND competitor_density = 0 THEN 'High Priority - Market Entry'
        WHEN store_coverage_gap > 0 AND a > 70 THEN 'Consider - Market Development'
        WHEN market_saturation > 80 THEN 'Monitor - Market Saturated'
        ELSE 'Maintain - Adequate Coverage'
    END AS recommended_action,
    revenue_gap_kes AS revenue_opportunity_kes,
    (store_coverage_gap > 0.5 AND customer_penetration_rate < 20)::INTEGER AS underserved_flag,
    (market_saturation > 80)::INTEGER AS overserved_flag,
    (round(opportunity_score, 10) > 70)::INTEGER AS high_opportunity_flag
FROM county_coverage_gaps AS gaps JOIN inputs USING (county_name)
