-- Error payloads of manifest rows, unpacked.
SELECT load_id, stage_name, load_status, datetime_loaded,
       CASE WHEN json_valid(error_message) THEN json_extract_string(error_message, '$.error_type') END AS error_type,
       CASE WHEN json_valid(error_message) THEN json_extract_string(error_message, '$.error_message') END AS error_text,
       CASE WHEN json_valid(error_message)
            THEN TRY_CAST(json_extract_string(error_message, '$.timestamp') AS TIMESTAMPTZ) END AS error_time
FROM (SELECT DISTINCT * FROM load_manifest) WHERE error_message IS NOT NULL
