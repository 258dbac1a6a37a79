-- uses clinical views
-- Three error checks over staged observations.
, c AS (
    SELECT count(*) FILTER (WHERE observation_code = '4548-4' AND value_quantity IS NOT NULL
                              AND NOT (value_quantity BETWEEN 3.0 AND 20.0)) AS bad,
           count(*) FILTER (WHERE patient_id IS NULL) AS null_patient, count(*) AS n
    FROM stg_observation_min
)
SELECT 'hba1c_in_range' AS check_name, 'error' AS severity, bad = 0 AS success, bad AS unexpected_count FROM c
UNION ALL SELECT 'patient_id_not_null', 'error', null_patient = 0, null_patient FROM c
UNION ALL SELECT 'row_count_between', 'error', n BETWEEN 10000 AND 500000,
                 CAST(CASE WHEN n BETWEEN 10000 AND 500000 THEN 0 ELSE 1 END AS BIGINT) FROM c
