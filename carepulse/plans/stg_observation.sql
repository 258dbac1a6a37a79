-- uses clinical views
-- json columns compare as parsed JSON
-- Observations, one row per entry.
SELECT * FROM stg_observation_full
