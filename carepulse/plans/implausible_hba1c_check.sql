-- uses clinical views
-- HbA1c (4548-4, any status or system) outside 3.0 to 20.0.
SELECT observation_id, patient_id, status, value_quantity, effective_datetime
FROM stg_observation_min
WHERE observation_code = '4548-4' AND value_quantity IS NOT NULL AND NOT (value_quantity BETWEEN 3.0 AND 20.0)
