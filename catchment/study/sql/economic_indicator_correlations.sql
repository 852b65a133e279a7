-- uses: silver_economic
WITH readings AS (
    UNPIVOT (SELECT row_number() OVER () AS row_no, * FROM silver_economic)
    ON consumer_confidence_index, gdp_growth_rate, inflation_rate, retail_sales_index,
        retail_vacancy_rate, unemployment_rate
    INTO NAME indicator VALUE amount
),
pairs AS (
    SELECT
        key_of(a.county) AS county_key, a.indicator AS indicator_a, b.indicator AS indicator_b,
        a.amount AS x, b.amount AS y
    FROM readings AS a JOIN readings AS b ON a.row_no = b.row_no AND a.indicator < b.indicator
)
SELECT
    if(grouping(county_key) = 1, 'all', 'county') AS level,
    coalesce(county_key, '*') AS county_key, indicator_a, indicator_b,
    count(*) AS observations,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY indicator_a, indicator_b, ROLLUP (pairs.county_key)
