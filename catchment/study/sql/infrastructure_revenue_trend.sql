-- uses: county_master, county_monthly_sales
WITH points AS (
    SELECT infrastructure_composite AS x, x * x AS xx, total_revenue_kes / 1e6 AS y
    FROM county_master
    LEFT JOIN county_monthly_sales
        ON county_key = nullif(key_of(county_name), '') AND is_latest_month
),
fit AS (
    SELECT
        count(*) AS counties_fitted, min(x) AS lowest, max(x) AS highest,
        var_pop(x) * var_pop(xx) - covar_pop(x, xx) ** 2 AS determinant,
        (covar_pop(x, y) * var_pop(xx) - covar_pop(xx, y) * covar_pop(x, xx)) / determinant AS b,
        (covar_pop(xx, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, xx)) / determinant AS c,
        avg(y) - b * avg(x) - c * avg(xx) AS a
    FROM points
    WHERE y IS NOT NULL
    HAVING count(DISTINCT x) >= 3
)
SELECT
    point_no::INTEGER AS point_no,
    lowest + (highest - lowest) * point_no / 99 AS infrastructure_composite,
    a + b * infrastructure_composite + c * infrastructure_composite ** 2 AS trend_revenue_millions,
    counties_fitted,
    (SELECT nullif(corr(x, coalesce(y, 0)), 'NaN') FROM points) AS correlation
FROM (SELECT *, unnest(range(100)) AS point_no FROM fit)
