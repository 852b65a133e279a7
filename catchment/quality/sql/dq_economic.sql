-- uses: silver_economic
WITH checked (layer, county, year_month, year, month, growth, inflation, jobless) AS (
    SELECT 'bronze', county, year_month, as_int(year), as_int(month),
        as_rate(gdp_growth_rate), as_rate(inflation_rate), as_rate(unemployment_rate)
    FROM economic_raw
    UNION ALL
    SELECT 'silver', county, year_month, year, month,
        gdp_growth_rate, inflation_rate, unemployment_rate
    FROM silver_economic
)
SELECT
    layer,
    count(*) AS total_records,
    count(DISTINCT key_of(county)) FILTER (NOT is_blank(county)) AS counties_with_data,
    count(DISTINCT year_month) AS unique_months,
    min(year_month) AS first_month,
    max(year_month) AS last_month,
    min(year) AS earliest_year,
    max(year) AS latest_year,
    avg(inflation) AS avg_inflation_rate,
    min(inflation) AS min_inflation_rate,
    max(inflation) AS max_inflation_rate,
    stddev_samp(inflation) AS inflation_volatility,
    count(*) FILTER (year IS NULL OR month IS NULL) AS missing_months,
    count(*) - count(growth + inflation + jobless) AS data_gaps,
    count(*) FILTER (abs(inflation) > 20) AS extreme_volatility,
    count(*) FILTER (growth NOT BETWEEN -10 AND 20) AS unrealistic_gdp,
    count(*) FILTER (inflation NOT BETWEEN 0 AND 50) AS unrealistic_inflation,
    count(*) FILTER (jobless NOT BETWEEN 0 AND 50) AS unrealistic_unemployment,
    count(*) FILTER (
        growth NOT BETWEEN -10 AND 20 OR least(inflation, jobless) < 0
        OR greatest(inflation, jobless) > 50) AS unrealistic_values,
    if(missing_months + data_gaps > 0, 'HIGH', if(extreme_volatility > 0, 'MEDIUM', 'LOW'))
        AS series_severity,
    if(unrealistic_values > 0, 'MEDIUM', 'LOW') AS indicator_severity
FROM checked
GROUP BY layer
