-- uses clinical views
-- json columns compare as parsed JSON
-- Finished encounters with participants.
SELECT * FROM stg_encounter_full
