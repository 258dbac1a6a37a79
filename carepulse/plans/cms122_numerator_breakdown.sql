-- uses clinical views
-- Patients per numerator reason with a one-decimal share.
SELECT coalesce(numerator_reason, 'CONTROLLED (not in numerator)') AS category,
       count(*) AS patient_count,
       CAST(round(CAST(count(*) * 100 AS DECIMAL(38, 6)) / sum(count(*)) OVER (), 1) AS DOUBLE) AS pct
FROM measure_cms122
GROUP BY 1
ORDER BY patient_count DESC, category
