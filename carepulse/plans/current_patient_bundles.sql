-- uses clinical views
-- One copy of each raw bundle that is not superseded.
SELECT raw_bundle_id, raw_bundle, load_id, source_filename, file_row_number, source_system,
       is_superseded, datetime_loaded, loaded_by, loaded_role
FROM current_bundles
