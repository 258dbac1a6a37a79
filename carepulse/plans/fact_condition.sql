-- uses clinical views
-- json columns compare as parsed JSON
-- Conditions with patient context.
SELECT c.*, d.birth_date, d.gender, d.race, d.ethnicity, d.is_diabetic
FROM stg_condition_full c LEFT JOIN dim_patient_full d ON c.patient_id = d.patient_id
