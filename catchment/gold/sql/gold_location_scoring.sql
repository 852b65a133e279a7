-- uses: silver_gis_locations, keyed_counties, gold_dim_county, county_rivals
-- uses: site_format_potential
WITH scores AS (
    SELECT
        location_id, county_id, mean_revenue,
        coalesce(rival_stores, 0) AS rivals,
        3 * (visibility_score::DOUBLE + accessibility_score)
            + 2 * least(parking_capacity, 20)::DOUBLE AS q,
        if(rivals >= 5, 0, if(rivals >= 3, 20, if(rivals >= 1, 40, 80)))::DOUBLE AS c
    FROM silver_gis_locations AS s
    LEFT JOIN keyed_counties AS k ON k.county_key = key_of(s.county) AND k.wins_lookups
    LEFT JOIN county_rivals AS r ON r.county_key = key_of(s.county)
),
markets AS (SELECT *, round(market_attractiveness_score, 11) AS m FROM gold_dim_county)
SELECT
    site.* EXCLUDE (data_source),
    population_2023 AS county_population,
    avg_household_income_kes AS county_income_kes,
    latest_unemployment_rate AS county_unemployment_rate,
    store_count AS county_store_count,
    competitor_density AS county_competitor_density,
    m AS county_market_score,
    rivals AS nearby_competitors,
    coalesce(mean_revenue, 0) AS avg_competitor_revenue,
    q AS site_quality_score, m AS market_potential_score, c AS competition_score,
    0.4 * (q + m) + 0.2 * c AS overall_location_score,
    CASE
        WHEN m IS NULL THEN 'Insufficient data'
        WHEN q > 70 AND m > 70 AND c > 60 THEN 'Recommended'
        ELSE if(q > 50 AND m > 60 AND c > 40, 'Consider', 'Not Recommended')
    END AS recommendation,
    suggested_store_format, estimated_monthly_potential_kes,
    if(q > 80 AND m > 80, 1, 0) AS quick_win_flag,
    if(q > 60 AND m > 90, 1, 0) AS long_term_flag,
    infrastructure_ready_flag
FROM silver_gis_locations AS site
JOIN scores USING (location_id)
JOIN site_format_potential USING (location_id)
LEFT JOIN markets USING (county_id)
