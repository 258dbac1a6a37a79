-- uses clinical views
-- Row counts of the seven rebuilt mart tables.
SELECT 'dim_patient' AS table_name, count(*) AS row_count FROM dim_patient_full
UNION ALL SELECT 'fact_encounter', count(*)
  FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id
UNION ALL SELECT 'fact_condition', count(*)
  FROM stg_condition_full c LEFT JOIN dim_patient_full d ON c.patient_id = d.patient_id
UNION ALL SELECT 'fact_observation', count(*)
  FROM stg_observation_full o LEFT JOIN dim_patient_full d ON o.patient_id = d.patient_id
UNION ALL SELECT 'fact_medication_request', count(*)
  FROM stg_medication_request_full m LEFT JOIN dim_patient_full d ON m.patient_id = d.patient_id
UNION ALL SELECT 'cms122_measure', count(*) FROM measure_cms122
UNION ALL SELECT 'cms111_measure', count(*) FROM admitted_visits
