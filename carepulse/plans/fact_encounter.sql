-- uses clinical views
-- json columns compare as parsed JSON
-- Encounters with patient context and age at encounter.
SELECT e.*, d.birth_date, d.gender, d.race, d.ethnicity, d.is_diabetic, d.is_deceased,
       CAST(year(e.encounter_start_date) - year(d.birth_date) AS BIGINT) AS age_at_encounter
FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id
