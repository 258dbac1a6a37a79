-- uses clinical views
-- Active, confirmed conditions coded in the Diabetes value set.
SELECT c.condition_id, c.patient_id, c.condition_code, c.condition_code_system, c.clinical_status,
       c.verification_status, c.onset_datetime
FROM stg_condition_min c
WHERE c.verification_status = 'confirmed' AND c.clinical_status IN ('active', 'recurrence', 'relapse')
  AND EXISTS (SELECT 1 FROM code_map m
               WHERE m.value_set_oid = '2.16.840.1.113883.3.464.1003.103.12.1001'
                 AND m.fhir_uri = c.condition_code_system AND m.code = c.condition_code)
