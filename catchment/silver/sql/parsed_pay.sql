-- Every raw employee row beside its pay terms as numbers.
WITH pieces AS (
    SELECT
        raw,
        regexp_replace(salary, 'ksh|kes|,| ', '', 'gi') AS salary_text,
        regexp_replace(overtime, 'ksh|kes|,| ', '', 'gi') AS overtime_text,
        split_part(performance_rating, '/', 1) AS rating_text,
        folded(performance_rating) AS rating_word,
        regexp_extract(trimmed(shift_hours), '^(.*)-(.*)$', 1) AS starts,
        regexp_extract(trimmed(shift_hours), '^(.*)-(.*)$', 2) AS ends
    FROM hr_raw AS raw
)
SELECT
    raw,
    least(greatest(any_size(salary_text), 0), 9999999999999999.99)::DECIMAL(18, 2) AS salary,
    if(folded(raw.overtime) IN ('yes', 'y', 'true', '1'),
       round(salary::DECIMAL(30, 2) * 0.1, 2),
       least(greatest(any_size(overtime_text), 0), 9999999999999999.99))::DECIMAL(18, 2)
        AS overtime,
    CASE
        WHEN rating_word IN ('excellent', 'outstanding') THEN 4.5
        WHEN rating_word IN ('very good', 'above average') THEN 4
        WHEN rating_word IN ('good', 'average', 'satisfactory') THEN 3
        WHEN rating_word IN ('fair', 'below average', 'needs improvement') THEN 2
        WHEN rating_word IN ('poor', 'unsatisfactory') THEN 1
        WHEN any_size(rating_text) > 9.9 THEN 9.9
        WHEN any_size(rating_text) < 0 THEN 0
        ELSE coalesce(as_score(rating_text), 3)
    END::DECIMAL(3, 1) AS performance_rating,
    coalesce(
        round((date_diff('minute', as_clock(starts), as_clock(ends)) + 1440) % 1440 / 60, 2),
        as_rate(raw.shift_hours),
        8)::DECIMAL(5, 2) AS shift_hours
FROM pieces
