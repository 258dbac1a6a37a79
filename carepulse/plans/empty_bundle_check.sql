-- Raw bundles whose entry array is missing, not an array or empty.
SELECT DISTINCT ON (raw_bundle_id) raw_bundle_id, load_id, source_filename
FROM raw_bundles
WHERE NOT json_valid(raw_bundle)
   OR coalesce(json_type(raw_bundle, '$.entry'), 'NULL') <> 'ARRAY'
   OR json_array_length(raw_bundle, '$.entry') = 0
