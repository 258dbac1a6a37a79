-- uses clinical views
-- Actual rate beside the rate implied by a 30% poor-control share among tested patients, and the benchmark.
SELECT 'actual' AS scenario, denominator, no_result, poor_tested AS poor_control_tested,
       numerator AS total_numerator, rate
FROM diag_rate
UNION ALL
SELECT 'realistic_simulation', denominator, no_result,
       CAST(floor(CAST(denominator - no_result AS DOUBLE) * 0.30) AS BIGINT),
       CAST(floor(CAST(denominator - no_result AS DOUBLE) * 0.30) AS BIGINT) + no_result,
       CASE WHEN denominator > 0
            THEN (CAST(floor(CAST(denominator - no_result AS DOUBLE) * 0.30) AS BIGINT) + no_result) * 100.0 / denominator END
FROM diag_rate
UNION ALL
SELECT 'benchmark', NULL, NULL, NULL, NULL, 27.3
