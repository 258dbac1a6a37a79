-- uses clinical views
-- Every CMS122 diagnostic as labelled numbers.
SELECT 'funnel' AS section, step AS metric, CAST(patient_count AS DOUBLE) AS value FROM diag_funnel
UNION ALL SELECT 'breakdown', category, CAST(patient_count AS DOUBLE) FROM diag_breakdown
UNION ALL SELECT 'distribution', 'tested_patients', CAST(tested_patients AS DOUBLE) FROM diag_distribution
UNION ALL SELECT 'distribution', 'mean_hba1c', mean_hba1c FROM diag_distribution
UNION ALL SELECT 'distribution', 'median_hba1c', median_hba1c FROM diag_distribution
UNION ALL SELECT 'distribution', 'min_hba1c', min_hba1c FROM diag_distribution
UNION ALL SELECT 'distribution', 'max_hba1c', max_hba1c FROM diag_distribution
UNION ALL SELECT 'distribution', 'pct_above_9', pct_above_9 FROM diag_distribution
UNION ALL SELECT 'rate', 'denominator', CAST(denominator AS DOUBLE) FROM diag_rate
UNION ALL SELECT 'rate', 'no_result', CAST(no_result AS DOUBLE) FROM diag_rate
UNION ALL SELECT 'rate', 'poor_tested', CAST(poor_tested AS DOUBLE) FROM diag_rate
UNION ALL SELECT 'rate', 'absent_result', CAST(absent_result AS DOUBLE) FROM diag_rate
UNION ALL SELECT 'rate', 'numerator', CAST(numerator AS DOUBLE) FROM diag_rate
UNION ALL SELECT 'rate', 'rate', rate FROM diag_rate
UNION ALL SELECT 'audit', 'denominator_matches', CASE WHEN matches THEN 1.0 ELSE 0.0 END FROM diag_denominator_audit
UNION ALL SELECT 'audit', 'numerator_violations', CAST(count(*) AS DOUBLE) FROM diag_numerator_audit
