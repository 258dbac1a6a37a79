-- Summary of the raw suite: failing only on error checks.
WITH raw_checks AS (
    SELECT 'row_count_between' AS check_name, 'error' AS severity, n BETWEEN 1000 AND 40000 AS success,
           CAST(CASE WHEN n BETWEEN 1000 AND 40000 THEN 0 ELSE 1 END AS BIGINT) AS unexpected_count
    FROM (SELECT count(*) AS n FROM raw_bundles)
    UNION ALL
    SELECT 'raw_bundle_not_null', 'error', nulls = 0, nulls
    FROM (SELECT count(*) FILTER (WHERE raw_bundle IS NULL) AS nulls FROM raw_bundles)
    UNION ALL
    SELECT 'raw_bundle_id_unique', 'error', dups = 0, dups
    FROM (SELECT CAST(coalesce(sum(k), 0) AS BIGINT) AS dups FROM (
            SELECT count(*) AS k FROM raw_bundles WHERE raw_bundle_id IS NOT NULL
            GROUP BY raw_bundle_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'entry_not_empty', 'error', empties = 0, empties
    FROM (SELECT count(*) AS empties FROM raw_bundles
          WHERE NOT json_valid(raw_bundle) OR coalesce(json_type(raw_bundle, '$.entry'), 'NULL') <> 'ARRAY'
             OR json_array_length(raw_bundle, '$.entry') = 0)
)
SELECT 'raw' AS suite, count(*) FILTER (WHERE NOT success AND severity = 'error') = 0 AS success,
       count(*) AS evaluated, count(*) FILTER (WHERE success) AS successful,
       count(*) FILTER (WHERE NOT success AND severity = 'error') AS failed_errors,
       count(*) FILTER (WHERE NOT success AND severity = 'warn') AS failed_warnings
FROM raw_checks
