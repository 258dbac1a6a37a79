-- uses clinical views
-- json columns compare as parsed JSON
-- Observations without the HbA1c flag, with patient context.
SELECT o.* EXCLUDE (is_hba1c), d.birth_date, d.gender, d.is_diabetic
FROM stg_observation_full o LEFT JOIN dim_patient_full d ON o.patient_id = d.patient_id
