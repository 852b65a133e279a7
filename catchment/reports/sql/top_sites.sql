-- uses: gold_location_scoring
SELECT
    row_number() OVER (ORDER BY round(overall_location_score, 10) DESC, location_id)::INTEGER
        AS position,
    location_id, site_name, county, overall_location_score, estimated_monthly_potential_kes
FROM gold_location_scoring
WHERE recommendation = 'Recommended'
QUALIFY position <= 10
