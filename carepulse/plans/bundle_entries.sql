-- uses clinical views
-- json columns compare as parsed JSON
-- One row per entry of each current bundle.
SELECT raw_bundle_id, entry_index, resource_type, resource_id, r AS resource_json, source_filename, loaded_at
FROM entries
