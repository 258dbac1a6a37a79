-- uses clinical views
-- NULL counts of the declared not-null staging columns.
SELECT 'stg_patient' AS model, 'patient_id' AS column_name, 'error' AS severity, count(*) FILTER (WHERE patient_id IS NULL) AS null_count FROM stg_patient_core
UNION ALL SELECT 'stg_patient', 'source_filename', 'error', count(*) FILTER (WHERE source_filename IS NULL) FROM stg_patient_core
UNION ALL SELECT 'stg_patient', 'birth_date', 'warn', count(*) FILTER (WHERE birth_date IS NULL) FROM stg_patient_core
UNION ALL SELECT 'stg_encounter', 'encounter_id', 'error', count(*) FILTER (WHERE encounter_id IS NULL) FROM stg_encounter_min
UNION ALL SELECT 'stg_encounter', 'patient_id', 'error', count(*) FILTER (WHERE patient_id IS NULL) FROM stg_encounter_min
UNION ALL SELECT 'stg_encounter', 'status', 'error', count(*) FILTER (WHERE status IS NULL) FROM stg_encounter_min
UNION ALL SELECT 'stg_encounter', 'encounter_class_code', 'warn', count(*) FILTER (WHERE encounter_class_code IS NULL) FROM stg_encounter_min
UNION ALL SELECT 'stg_encounter', 'encounter_start', 'warn', count(*) FILTER (WHERE encounter_start IS NULL) FROM stg_encounter_min
UNION ALL SELECT 'stg_condition', 'condition_id', 'error', count(*) FILTER (WHERE condition_id IS NULL) FROM stg_condition_min
UNION ALL SELECT 'stg_condition', 'patient_id', 'error', count(*) FILTER (WHERE patient_id IS NULL) FROM stg_condition_min
UNION ALL SELECT 'stg_observation', 'observation_id', 'error', count(*) FILTER (WHERE observation_id IS NULL) FROM stg_observation_min
UNION ALL SELECT 'stg_observation', 'patient_id', 'error', count(*) FILTER (WHERE patient_id IS NULL) FROM stg_observation_min
UNION ALL SELECT 'stg_medication_request', 'medication_request_id', 'error', count(*) FILTER (WHERE medication_request_id IS NULL) FROM stg_medication_request_min
UNION ALL SELECT 'stg_medication_request', 'patient_id', 'error', count(*) FILTER (WHERE patient_id IS NULL) FROM stg_medication_request_min
