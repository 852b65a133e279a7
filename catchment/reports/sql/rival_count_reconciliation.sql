-- uses: keyed_counties, silver_competitor_stores, silver_competitors
WITH atlases AS (
    -- DuckDB lets a comma before the closing brace pass; JSON doesn't.
    SELECT county_id, TRY_CAST(competitor_counts_json AS JSON) AS atlas
    FROM keyed_counties
    WHERE NOT regexp_matches(competitor_counts_json, ',\s*}\s*$')
),
listed AS (
    SELECT county_id, member.key AS competitor_name, TRY_CAST(member.value AS BIGINT) AS stores
    FROM atlases, json_each(atlas) AS member
    WHERE json_type(atlas) = 'OBJECT'
    QUALIFY bool_and(member.type IN ('BIGINT', 'UBIGINT')) OVER (PARTITION BY county_id)
        AND count(DISTINCT member.key) OVER (PARTITION BY county_id)
            = count(*) OVER (PARTITION BY county_id)
),
found AS (
    SELECT county_id, competitor_name, count(*) AS stores
    FROM silver_competitor_stores
    JOIN silver_competitors USING (competitor_id)
    JOIN keyed_counties ON county_key = key_of(county)
    WHERE competitor_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    county_id, competitor_name,
    listed.stores AS listed_stores,
    coalesce(found.stores, 0) AS surveyed_stores,
    surveyed_stores - listed_stores AS difference
FROM listed FULL JOIN found USING (county_id, competitor_name)
