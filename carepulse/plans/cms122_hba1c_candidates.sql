-- uses clinical views
-- Final in-period results coded in the HbA1c value set.
SELECT observation_id, patient_id, effective_datetime, effective_date, value_quantity, data_absent_reason_code
FROM hba1c_candidates
