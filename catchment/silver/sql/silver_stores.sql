SELECT * REPLACE (as_int(size_sqm) AS size_sqm)
FROM stores_raw AS raw
WHERE raw.size_sqm IS NULL OR as_int(raw.size_sqm) > 0
