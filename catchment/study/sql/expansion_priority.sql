-- uses: county_master, county_monthly_sales, economic_resilience
WITH inputs AS (
    SELECT
        m.*, r.resilience_score,
        coalesce(s.unique_customers, 0) AS customers,
        100 * customers / nullif(population::BIGINT + 1, 0) AS penetration,
        1 / (rival_chains + 1) AS openness
    FROM county_master AS m
    LEFT JOIN county_monthly_sales AS s
        ON s.county_key = nullif(key_of(county_name), '') AND s.is_latest_month
    LEFT JOIN economic_resilience AS r ON r.county_key = key_of(county_name)
),
scored AS (
    SELECT
        county_name, population, avg_household_income, own_stores, rival_chains,
        customers AS unique_customers,
        0.3 * (avg_household_income / nullif(max(avg_household_income) OVER (), 0))
            + 0.25 * penetration / nullif(max(penetration) OVER () + 1, 0)
            + 0.25 * openness / max(openness) OVER () + urbanization_rate / 500
            AS roi_potential_score,
        resilience_score, infrastructure_composite,
        0.4 * roi_potential_score + 0.35 * coalesce(resilience_score, 0.5)
            + infrastructure_composite / 400 AS expansion_priority_score,
        round(expansion_priority_score, 11) AS score
    FROM inputs
)
SELECT
    * EXCLUDE (score),
    3 - (score >= median(score) OVER ())::INTEGER
        - (score >= quantile_cont(score, 0.75) OVER ())::INTEGER AS tier,
    row_number() OVER (ORDER BY score DESC, county_name)::INTEGER AS priority_rank
FROM scored
