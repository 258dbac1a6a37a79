-- uses clinical views
-- json columns compare as parsed JSON
-- Staged patients with the diabetic flag.
SELECT * FROM dim_patient_full
