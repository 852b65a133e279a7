-- uses: parsed_pay
SELECT
    trimmed(raw.employee_id) AS employee_id,
    coalesce(trimmed(raw.first_name), '') AS first_name,
    coalesce(trimmed(raw.last_name), '') AS last_name,
    CASE
        WHEN folded(raw.gender) IN ('m', 'male', '1') THEN 'Male'
        WHEN folded(raw.gender) IN ('f', 'female', '0') THEN 'Female'
        ELSE sentence_case(raw.gender)
    END AS gender,
    sentence_case(raw.county) AS county,
    sentence_case(raw.town) AS town,
    as_date(raw.hiredate) AS hiredate,
    coalesce(trimmed(raw.department), '') AS department,
    coalesce(trimmed(raw.job_title), '') AS job_title,
    coalesce(trimmed(raw.education_level), '') AS education_level,
    salary, performance_rating, overtime,
    coalesce(trimmed(raw.store_id), '') AS store_id,
    coalesce(trimmed(raw.shift), '') AS shift,
    shift_hours,
    as_date(raw.birthdate) AS birthdate,
    as_date(raw.termdate) AS termdate,
    coalesce(trimmed(raw.data_source), 'HR_System') AS data_source,
    as_date(raw.extracted_date) AS extracted_date,
    greatest(as_int(raw.record_version), 1) AS record_version
FROM parsed_pay
WHERE raw.employee_id NOT ILIKE '%DUP%'
QUALIFY row_number() OVER (PARTITION BY trimmed(raw.employee_id) ORDER BY raw) = 1
