-- uses clinical views
-- json columns compare as parsed JSON
-- Medication requests with patient context.
SELECT m.*, d.birth_date, d.gender, d.is_diabetic
FROM stg_medication_request_full m LEFT JOIN dim_patient_full d ON m.patient_id = d.patient_id
