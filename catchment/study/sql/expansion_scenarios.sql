-- uses: expansion_priority
WITH scored AS (
    SELECT
        county_name,
        expansion_priority_score AS base_score,
        base_score - 0.35 * 0.10 * coalesce(resilience_score, 0) AS inflation_score,
        base_score - 0.4 * 0.15 * roi_potential_score AS income_score,
        priority_rank AS base_rank
    FROM expansion_priority
)
SELECT
    *,
    row_number() OVER (ORDER BY round(inflation_score, 11) DESC, county_name)::INTEGER
        AS inflation_rank,
    row_number() OVER (ORDER BY round(income_score, 11) DESC, county_name)::INTEGER AS income_rank,
    greatest(base_rank, inflation_rank, income_rank) <= 10 AS stable
FROM scored
