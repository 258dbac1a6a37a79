-- uses clinical views
-- The thirty declared staging tests.
, results AS (
SELECT 'stg_patient' AS model, 'patient_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_patient_core WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'encounter_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_encounter_min WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_condition' AS model, 'condition_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_condition_min WHERE condition_id IS NOT NULL GROUP BY condition_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_observation' AS model, 'observation_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_observation_min WHERE observation_id IS NOT NULL GROUP BY observation_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_medication_request' AS model, 'medication_request_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_medication_request_min WHERE medication_request_id IS NOT NULL GROUP BY medication_request_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_patient' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_patient_core WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_patient' AS model, 'source_filename' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_patient_core WHERE source_filename IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_patient' AS model, 'birth_date' AS column_name, 'not_null' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_patient_core WHERE birth_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'encounter_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_encounter_min WHERE encounter_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_encounter_min WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'status' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_encounter_min WHERE status IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'encounter_class_code' AS column_name, 'not_null' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_encounter_min WHERE encounter_class_code IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'encounter_start' AS column_name, 'not_null' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_encounter_min WHERE encounter_start IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_condition' AS model, 'condition_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_condition_min WHERE condition_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_condition' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_condition_min WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_observation' AS model, 'observation_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_observation_min WHERE observation_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_observation' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_observation_min WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_medication_request' AS model, 'medication_request_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_medication_request_min WHERE medication_request_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_medication_request' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM stg_medication_request_min WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_patient' AS model, 'gender' AS column_name, 'accepted_values' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_patient_core WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other', 'unknown')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'status' AS column_name, 'accepted_values' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_encounter_min WHERE status IS NOT NULL AND status NOT IN ('finished', 'in-progress', 'cancelled', 'entered-in-error', 'planned', 'arrived', 'triaged', 'onleave', 'unknown')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'encounter_class_code' AS column_name, 'accepted_values' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_encounter_min WHERE encounter_class_code IS NOT NULL AND encounter_class_code NOT IN ('AMB', 'EMER', 'IMP', 'OBSENC', 'VR', 'HH', 'PRENC')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_condition' AS model, 'clinical_status' AS column_name, 'accepted_values' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_condition_min WHERE clinical_status IS NOT NULL AND clinical_status NOT IN ('active', 'recurrence', 'relapse', 'inactive', 'remission', 'resolved')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_condition' AS model, 'verification_status' AS column_name, 'accepted_values' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_condition_min WHERE verification_status IS NOT NULL AND verification_status NOT IN ('unconfirmed', 'provisional', 'differential', 'confirmed', 'refuted', 'entered-in-error')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_observation' AS model, 'status' AS column_name, 'accepted_values' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_observation_min WHERE status IS NOT NULL AND status NOT IN ('registered', 'preliminary', 'final', 'amended', 'corrected', 'cancelled', 'entered-in-error', 'unknown')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_medication_request' AS model, 'status' AS column_name, 'accepted_values' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_medication_request_min WHERE status IS NOT NULL AND status NOT IN ('active', 'on-hold', 'cancelled', 'completed', 'entered-in-error', 'stopped', 'draft', 'unknown')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_encounter' AS model, 'patient_id' AS column_name, 'relationships' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_encounter_min WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patient_core WHERE patient_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_condition' AS model, 'patient_id' AS column_name, 'relationships' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_condition_min WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patient_core WHERE patient_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_observation' AS model, 'patient_id' AS column_name, 'relationships' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_observation_min WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patient_core WHERE patient_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_medication_request' AS model, 'patient_id' AS column_name, 'relationships' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM stg_medication_request_min WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patient_core WHERE patient_id IS NOT NULL)) AS BIGINT) AS failures
)
SELECT *, failures = 0 AS success FROM results
