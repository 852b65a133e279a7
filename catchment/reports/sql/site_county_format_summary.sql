-- uses: gold_location_scoring
WITH grouped AS (
    SELECT 'county' AS summary_by, key_of(county) AS group_value, * FROM gold_location_scoring
    UNION ALL
    SELECT 'format', suggested_store_format, * FROM gold_location_scoring
    WHERE recommendation = 'Recommended'
)
SELECT
    summary_by, group_value,
    count(*) AS locations,
    count(*) FILTER (recommendation = 'Recommended') AS recommended_locations,
    sum(quick_win_flag)::BIGINT AS quick_wins,
    avg(overall_location_score) AS avg_score,
    avg(competition_score) AS avg_competition_score,
    avg(estimated_monthly_potential_kes) AS avg_potential_kes
FROM grouped
GROUP BY ALL
