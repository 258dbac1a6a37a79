-- uses clinical views
-- Patient bundles flagged when a strictly later load delivers one of their patients.
SELECT raw_bundle_id, load_id, source_filename, is_superseded FROM patient_flags
