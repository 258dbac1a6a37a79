-- uses clinical views
-- Clinical rows whose patient id matches no staged patient.
, parents AS (SELECT DISTINCT patient_id FROM stg_patient_core WHERE patient_id IS NOT NULL)
SELECT 'stg_encounter' AS model, encounter_id AS record_id, patient_id FROM stg_encounter_min
 WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM parents)
UNION ALL SELECT 'stg_condition', condition_id, patient_id FROM stg_condition_min
 WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM parents)
UNION ALL SELECT 'stg_observation', observation_id, patient_id FROM stg_observation_min
 WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM parents)
UNION ALL SELECT 'stg_medication_request', medication_request_id, patient_id FROM stg_medication_request_min
 WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM parents)
