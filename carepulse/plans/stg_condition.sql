-- uses clinical views
-- json columns compare as parsed JSON
-- Conditions, one row per entry.
SELECT * FROM stg_condition_full
