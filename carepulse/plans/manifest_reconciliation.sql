-- Recorded rows_loaded per load and stage against distinct raw rows present.
WITH state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY load_id, stage_name
            ORDER BY datetime_loaded DESC, (load_status <> 'PENDING') DESC, load_status DESC) AS rn
        FROM (SELECT DISTINCT * FROM load_manifest)
    ) WHERE rn = 1
), raw AS (
    SELECT load_id, '@CLINICAL.RAW.PATIENT_STAGE' AS stage_name, count(DISTINCT raw_bundle_id) AS raw_rows
    FROM raw_bundles GROUP BY load_id
    UNION ALL
    SELECT load_id, '@CLINICAL.RAW.ORGANIZATION_STAGE', count(DISTINCT raw_organization_id)
    FROM raw_organizations GROUP BY load_id
    UNION ALL
    SELECT load_id, '@CLINICAL.RAW.PRACTITIONER_STAGE', count(DISTINCT raw_practitioner_id)
    FROM raw_practitioners GROUP BY load_id
)
SELECT coalesce(s.load_id, r.load_id) AS load_id, coalesce(s.stage_name, r.stage_name) AS stage_name,
       s.load_status, s.rows_loaded, coalesce(r.raw_rows, 0) AS raw_rows,
       coalesce(r.raw_rows, 0) - coalesce(s.rows_loaded, 0) AS difference,
       coalesce(r.raw_rows, 0) = coalesce(s.rows_loaded, 0) AS matches
FROM state s FULL OUTER JOIN raw r ON s.load_id = r.load_id AND s.stage_name = r.stage_name
