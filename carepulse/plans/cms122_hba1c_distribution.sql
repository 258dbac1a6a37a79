-- uses clinical views
-- Summary of tested patients' latest HbA1c values.
SELECT count(*) AS tested_patients, avg(hba1c_value) AS mean_hba1c,
       CAST(quantile_cont(hba1c_value, 0.5) AS DOUBLE) AS median_hba1c,
       min(hba1c_value) AS min_hba1c, max(hba1c_value) AS max_hba1c,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hba1c_value > 9.0) * 100.0 / count(*) END AS pct_above_9
FROM measure_cms122 WHERE hba1c_value IS NOT NULL
