-- uses: keyed_counties, silver_stores, silver_competitor_stores, silver_competitors
WITH chains AS (
    SELECT
        key_of(county) AS county_key, competitor_id,
        coalesce(competitor_name, competitor_id) AS name,
        count(*) AS stores,
        avg(store_size_sqm) AS size
    FROM silver_competitor_stores JOIN silver_competitors USING (competitor_id)
    GROUP BY ALL
),
markets AS (
    SELECT
        county_id, county_name, county_key, population_2023 AS population,
        coalesce(sum(stores), 0)::BIGINT AS theirs,
        count(competitor_id) AS distinct_competitors,
        coalesce(avg(size), 0) AS avg_competitor_size,
        list(name || ' (' || stores || ')' ORDER BY stores DESC, name) AS labels
    FROM keyed_counties LEFT JOIN chains USING (county_key)
    GROUP BY ALL
),
owned AS (
    SELECT *, (SELECT count(*) FROM silver_stores WHERE key_of(county) = county_key) AS ours
    FROM markets
),
shares AS (SELECT *, if(ours > 0, ours / (ours + theirs), 0) AS s FROM owned)
SELECT
    county_name, ours + theirs AS total_stores, ours AS our_store_count,
    theirs AS competitor_store_count, distinct_competitors,
    round(100 * s, 12) AS market_share_percentage,
    population,
    if(population > 0, total_stores * 100000 / population, 0) AS stores_per_100k,
    if(population > 0, theirs * 100000 / population, 0) AS competitors_per_100k,
    round(s * s + if(theirs > 0, (1 - s) * (1 - s) / theirs, 0), 14) AS herfindahl_index,
    if(theirs > 0, array_to_string(labels[:3], ', '), 'No Competitors') AS top_3_competitors,
    avg_competitor_size
FROM shares
