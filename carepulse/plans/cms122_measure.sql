-- uses clinical views
-- Each denominator patient classified by the latest in-period HbA1c result.
SELECT patient_id, birth_date, gender, race, ethnicity,
       DATE '2024-01-01' AS measurement_period_start, DATE '2024-12-31' AS measurement_period_end,
       true AS in_denominator, numerator_reason IS NOT NULL AS in_numerator, numerator_reason,
       hba1c_value, hba1c_date, data_absent_reason_code,
       CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result
FROM measure_cms122
