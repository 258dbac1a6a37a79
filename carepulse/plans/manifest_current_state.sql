-- Latest manifest row per load and stage.
SELECT * EXCLUDE (rn), load_status = 'PENDING' AS is_open FROM (
    SELECT *, row_number() OVER (
        PARTITION BY load_id, stage_name
        ORDER BY datetime_loaded DESC, (load_status <> 'PENDING') DESC, load_status DESC) AS rn
    FROM (SELECT DISTINCT * FROM load_manifest)
) WHERE rn = 1
