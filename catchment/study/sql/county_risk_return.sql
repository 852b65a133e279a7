-- uses: expansion_priority, economic_resilience, county_master
SELECT
    p.county_name, roi_potential_score, p.resilience_score, inflation_volatility,
    CASE
        WHEN roi_potential_score IS NULL THEN 'Unknown'
        WHEN roi >= quantile_cont(roi, 0.75) OVER () THEN 'High'
        WHEN roi >= median(roi) OVER () THEN 'Moderate'
        ELSE 'Low'
    END AS return_class,
    CASE
        WHEN p.resilience_score IS NULL THEN 'Unknown'
        WHEN round(p.resilience_score, 11) > 0.9 THEN 'Low'
        WHEN round(inflation_volatility, 11) > 1.2 THEN 'High'
        ELSE 'Moderate'
    END AS risk_class,
    CASE return_class || ' ' || risk_class
        WHEN 'High Low' THEN 'Focused priority'
        WHEN 'High Moderate' THEN 'Growth potential'
        WHEN 'Moderate Low' THEN 'Safe secondary'
    END AS portfolio_role,
    has_economic_data AS has_complete_data,
    count(*) FILTER (has_economic_data) OVER () AS complete_counties
FROM (SELECT *, round(roi_potential_score, 11) AS roi FROM expansion_priority) AS p
JOIN county_master USING (county_name)
LEFT JOIN economic_resilience ON county_key = key_of(county_name)
