-- uses clinical views
-- json columns compare as parsed JSON
-- Medication requests, one row per entry.
SELECT * FROM stg_medication_request_full
