-- uses: gold_dim_county, gold_market_gap, gold_competitive_intensity
WITH entries (list_name, county_name, measure, opportunity_pct) AS (
    SELECT 'top_expansion', county_name, final_location_score, NULL::DOUBLE FROM gold_dim_county
    UNION ALL
    SELECT 'rich_few_rivals', county_name, avg_household_income_kes, NULL FROM gold_dim_county
    WHERE avg_household_income_kes > 100000 AND competitor_density < 5
    UNION ALL
    SELECT 'at_risk', county_name, latest_inflation_rate, NULL FROM gold_dim_county
    WHERE risk_flag = 1
    UNION ALL
    SELECT 'infrastructure_gap', county_name, infrastructure_score, NULL FROM gold_dim_county
    WHERE infrastructure_score < 50
    UNION ALL
    SELECT 'top_underserved', county_name, opportunity_score, NULL FROM gold_market_gap
    WHERE underserved_flag = 1
    UNION ALL
    SELECT 'revenue_opportunity', county_name, revenue_opportunity_kes,
        100 * revenue_opportunity_kes / nullif(estimated_market_potential_kes, 0)
    FROM gold_market_gap
    WHERE revenue_opportunity_kes > 0
    UNION ALL
    SELECT 'most_contested', county_name, competitive_intensity_score, NULL
    FROM gold_competitive_intensity
    UNION ALL
    SELECT 'easy_entry', county_name, entry_barrier_score, NULL FROM gold_competitive_intensity
    WHERE underserved_market_flag = 1 OR competitive_intensity_level = 'Low'
)
SELECT
    list_name, county_name,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY round(measure, 10) * if(list_name IN ('infrastructure_gap', 'easy_entry'), 1, -1),
            county_name)::INTEGER AS position,
    measure, opportunity_pct
FROM entries
QUALIFY position <= 10 OR list_name NOT IN ('top_expansion', 'top_underserved', 'most_contested')
