-- uses: gold_competitive_intensity
WITH classed AS (
    SELECT
        *,
        herfindahl_index AS h,
        recommended_strategy AS strategy,
        if(h > 0.6, 'Highly Concentrated',
           if(h > 0.4, 'Moderately Concentrated',
              if(h > 0.2, 'Somewhat Concentrated', 'Fragmented'))) AS concentration
    FROM gold_competitive_intensity
)
SELECT
    summary_by, group_value,
    count(*) AS county_count,
    avg(competitive_intensity_score) AS avg_intensity,
    avg(market_share_percentage) AS avg_market_share
FROM classed UNPIVOT (group_value FOR summary_by IN (strategy, concentration))
GROUP BY ALL
