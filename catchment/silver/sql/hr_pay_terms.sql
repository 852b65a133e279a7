-- uses: parsed_pay
SELECT raw.employee_id, salary, overtime, performance_rating, shift_hours FROM parsed_pay
