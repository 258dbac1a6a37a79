-- uses clinical views
-- The forty declared tests of the dimension, facts and measures.
, results AS (
SELECT 'dim_patient' AS model, 'patient_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_patient_full WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_patient' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM dim_patient_full WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_patient' AS model, 'is_diabetic' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM dim_patient_full WHERE is_diabetic IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_patient' AS model, 'birth_date' AS column_name, 'not_null' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM dim_patient_full WHERE birth_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_patient' AS model, 'is_diabetic' AS column_name, 'accepted_values' AS test, 'error' AS severity, CAST((SELECT count(*) FROM dim_patient_full WHERE is_diabetic IS NOT NULL AND is_diabetic NOT IN (true, false)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'encounter_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'encounter_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE encounter_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'is_ed_encounter' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE is_ed_encounter IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'is_inpatient_encounter' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE is_inpatient_encounter IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'encounter_start' AS column_name, 'not_null' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE encounter_start IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'is_ed_encounter' AS column_name, 'accepted_values' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE is_ed_encounter IS NOT NULL AND is_ed_encounter NOT IN (true, false)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'is_inpatient_encounter' AS column_name, 'accepted_values' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE is_inpatient_encounter IS NOT NULL AND is_inpatient_encounter NOT IN (true, false)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_encounter' AS model, 'patient_id' AS column_name, 'relationships' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT e.*, d.is_deceased AS _d FROM stg_encounter_full e LEFT JOIN dim_patient_full d ON e.patient_id = d.patient_id) WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM dim_patient_full WHERE patient_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_condition' AS model, 'condition_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT c.* FROM stg_condition_full c LEFT JOIN dim_patient_full d ON c.patient_id = d.patient_id) WHERE condition_id IS NOT NULL GROUP BY condition_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_condition' AS model, 'condition_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT c.* FROM stg_condition_full c LEFT JOIN dim_patient_full d ON c.patient_id = d.patient_id) WHERE condition_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_condition' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT c.* FROM stg_condition_full c LEFT JOIN dim_patient_full d ON c.patient_id = d.patient_id) WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_condition' AS model, 'is_active_confirmed' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT c.* FROM stg_condition_full c LEFT JOIN dim_patient_full d ON c.patient_id = d.patient_id) WHERE is_active_confirmed IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_condition' AS model, 'is_active_confirmed' AS column_name, 'accepted_values' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT c.* FROM stg_condition_full c LEFT JOIN dim_patient_full d ON c.patient_id = d.patient_id) WHERE is_active_confirmed IS NOT NULL AND is_active_confirmed NOT IN (true, false)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_condition' AS model, 'patient_id' AS column_name, 'relationships' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT c.* FROM stg_condition_full c LEFT JOIN dim_patient_full d ON c.patient_id = d.patient_id) WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM dim_patient_full WHERE patient_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_observation' AS model, 'observation_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT o.* FROM stg_observation_full o LEFT JOIN dim_patient_full d ON o.patient_id = d.patient_id) WHERE observation_id IS NOT NULL GROUP BY observation_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_observation' AS model, 'observation_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT o.* FROM stg_observation_full o LEFT JOIN dim_patient_full d ON o.patient_id = d.patient_id) WHERE observation_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_observation' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT o.* FROM stg_observation_full o LEFT JOIN dim_patient_full d ON o.patient_id = d.patient_id) WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_observation' AS model, 'patient_id' AS column_name, 'relationships' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT o.* FROM stg_observation_full o LEFT JOIN dim_patient_full d ON o.patient_id = d.patient_id) WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM dim_patient_full WHERE patient_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_medication_request' AS model, 'medication_request_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT m.* FROM stg_medication_request_full m LEFT JOIN dim_patient_full d ON m.patient_id = d.patient_id) WHERE medication_request_id IS NOT NULL GROUP BY medication_request_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_medication_request' AS model, 'medication_request_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT m.* FROM stg_medication_request_full m LEFT JOIN dim_patient_full d ON m.patient_id = d.patient_id) WHERE medication_request_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_medication_request' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT m.* FROM stg_medication_request_full m LEFT JOIN dim_patient_full d ON m.patient_id = d.patient_id) WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_medication_request' AS model, 'patient_id' AS column_name, 'relationships' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT m.* FROM stg_medication_request_full m LEFT JOIN dim_patient_full d ON m.patient_id = d.patient_id) WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM dim_patient_full WHERE patient_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'cms122_measure' AS model, 'patient_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT *, numerator_reason IS NOT NULL AS in_numerator, true AS in_denominator, CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result FROM measure_cms122) WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'cms122_measure' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT *, numerator_reason IS NOT NULL AS in_numerator, true AS in_denominator, CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result FROM measure_cms122) WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'cms122_measure' AS model, 'in_numerator' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT *, numerator_reason IS NOT NULL AS in_numerator, true AS in_denominator, CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result FROM measure_cms122) WHERE in_numerator IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'cms122_measure' AS model, 'in_denominator' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT *, numerator_reason IS NOT NULL AS in_numerator, true AS in_denominator, CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result FROM measure_cms122) WHERE in_denominator IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'cms122_measure' AS model, 'measure_result' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT *, numerator_reason IS NOT NULL AS in_numerator, true AS in_denominator, CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result FROM measure_cms122) WHERE measure_result IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'cms122_measure' AS model, 'in_numerator' AS column_name, 'accepted_values' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT *, numerator_reason IS NOT NULL AS in_numerator, true AS in_denominator, CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result FROM measure_cms122) WHERE in_numerator IS NOT NULL AND in_numerator NOT IN (true, false)) AS BIGINT) AS failures
UNION ALL
SELECT 'cms122_measure' AS model, 'in_denominator' AS column_name, 'accepted_values' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT *, numerator_reason IS NOT NULL AS in_numerator, true AS in_denominator, CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result FROM measure_cms122) WHERE in_denominator IS NOT NULL AND in_denominator NOT IN (true)) AS BIGINT) AS failures
UNION ALL
SELECT 'cms122_measure' AS model, 'measure_result' AS column_name, 'accepted_values' AS test, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT *, numerator_reason IS NOT NULL AS in_numerator, true AS in_denominator, CASE WHEN numerator_reason IS NOT NULL THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result FROM measure_cms122) WHERE measure_result IS NOT NULL AND measure_result NOT IN ('CONTROLLED', 'POOR_CONTROL')) AS BIGINT) AS failures
UNION ALL
SELECT 'cms111_measure' AS model, 'ed_encounter_id' AS column_name, 'unique' AS test, 'error' AS severity, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM admitted_visits WHERE ed_encounter_id IS NOT NULL GROUP BY ed_encounter_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'cms111_measure' AS model, 'ed_encounter_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM admitted_visits WHERE ed_encounter_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'cms111_measure' AS model, 'patient_id' AS column_name, 'not_null' AS test, 'error' AS severity, CAST((SELECT count(*) FROM admitted_visits WHERE patient_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'cms111_measure' AS model, 'ed_time_minutes' AS column_name, 'not_null' AS test, 'warn' AS severity, CAST((SELECT count(*) FROM admitted_visits WHERE ed_time_minutes IS NULL) AS BIGINT) AS failures
)
SELECT *, failures = 0 AS success FROM results
