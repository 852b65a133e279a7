-- How raw text is read, for the SQL definitions of the queries. Unreadable text gives null.

CREATE MACRO trimmed(value) AS trim(value, ' ');
CREATE MACRO folded(value) AS lower(trim(value, ' '));
CREATE MACRO is_blank(value) AS coalesce(trim(value, ' '), '') = '';
CREATE MACRO key_of(value) AS coalesce(lower(trim(value, ' ')), '');
CREATE MACRO sentence_case(value) AS
    if(is_blank(value), 'Unknown', upper(trimmed(value)[1]) || lower(trimmed(value)[2:]));

CREATE MACRO number_text(value) AS
    regexp_extract(
        trim(regexp_replace(value, '[\r\n]', '', 'g'), ' '), '^[+-]?[0-9]+(\.[0-9]+)?$');
CREATE MACRO integer_text(value) AS regexp_extract(number_text(value), '^[^.]*$');
CREATE MACRO as_int(value) AS TRY_CAST(integer_text(value) AS INTEGER);
CREATE MACRO as_money(value) AS TRY_CAST(as_wide(value) AS DECIMAL(18, 2));
CREATE MACRO as_rate(value) AS TRY_CAST(as_wide(value) AS DECIMAL(5, 2));
CREATE MACRO as_wide(value) AS TRY_CAST(number_text(value) AS DECIMAL(38, 2));
CREATE MACRO as_score(value) AS
    TRY_CAST(TRY_CAST(number_text(value) AS DECIMAL(38, 1)) AS DECIMAL(3, 1));
CREATE MACRO as_degrees(value) AS
    TRY_CAST(TRY_CAST(number_text(value) AS DECIMAL(38, 6)) AS DECIMAL(10, 6));

-- A number of any size with two decimals. One beyond 30 digits stands as 10^30, ready to clamp.
CREATE MACRO any_size(value) AS
    if(abs(TRY_CAST(number_text(value) AS DOUBLE)) > 1e30,
       CAST(sign(TRY_CAST(number_text(value) AS DOUBLE)) * 1e30 AS DECIMAL(38, 2)),
       as_wide(value));

CREATE MACRO as_time(value) AS
    CASE
        WHEN regexp_full_match(
            trimmed(value), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            THEN TRY_CAST(trimmed(value) AS TIMESTAMP)
        WHEN regexp_full_match(trimmed(value), '\d\d/\d\d/\d{4}')
            THEN try_strptime(trimmed(value), '%m/%d/%Y')
    END;
CREATE MACRO as_date(value) AS CAST(as_time(value) AS DATE);
CREATE MACRO as_clock(value) AS
    if(regexp_full_match(value, '([01]\d|2[0-3]):[0-5]\d'), TRY_CAST(value AS TIME), NULL);
