-- uses clinical views
-- Values outside the accepted code lists, with counts.
SELECT 'stg_patient' AS model, 'gender' AS column_name, gender AS value, count(*) AS row_count FROM stg_patient_core
 WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other', 'unknown') GROUP BY gender
UNION ALL
SELECT 'stg_encounter' AS model, 'status' AS column_name, status AS value, count(*) AS row_count FROM stg_encounter_min
 WHERE status IS NOT NULL AND status NOT IN ('finished', 'in-progress', 'cancelled', 'entered-in-error', 'planned', 'arrived', 'triaged', 'onleave', 'unknown') GROUP BY status
UNION ALL
SELECT 'stg_encounter' AS model, 'encounter_class_code' AS column_name, encounter_class_code AS value, count(*) AS row_count FROM stg_encounter_min
 WHERE encounter_class_code IS NOT NULL AND encounter_class_code NOT IN ('AMB', 'EMER', 'IMP', 'OBSENC', 'VR', 'HH', 'PRENC') GROUP BY encounter_class_code
UNION ALL
SELECT 'stg_condition' AS model, 'clinical_status' AS column_name, clinical_status AS value, count(*) AS row_count FROM stg_condition_min
 WHERE clinical_status IS NOT NULL AND clinical_status NOT IN ('active', 'recurrence', 'relapse', 'inactive', 'remission', 'resolved') GROUP BY clinical_status
UNION ALL
SELECT 'stg_condition' AS model, 'verification_status' AS column_name, verification_status AS value, count(*) AS row_count FROM stg_condition_min
 WHERE verification_status IS NOT NULL AND verification_status NOT IN ('unconfirmed', 'provisional', 'differential', 'confirmed', 'refuted', 'entered-in-error') GROUP BY verification_status
UNION ALL
SELECT 'stg_observation' AS model, 'status' AS column_name, status AS value, count(*) AS row_count FROM stg_observation_min
 WHERE status IS NOT NULL AND status NOT IN ('registered', 'preliminary', 'final', 'amended', 'corrected', 'cancelled', 'entered-in-error', 'unknown') GROUP BY status
UNION ALL
SELECT 'stg_medication_request' AS model, 'status' AS column_name, status AS value, count(*) AS row_count FROM stg_medication_request_min
 WHERE status IS NOT NULL AND status NOT IN ('active', 'on-hold', 'cancelled', 'completed', 'entered-in-error', 'stopped', 'draft', 'unknown') GROUP BY status
