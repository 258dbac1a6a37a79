-- uses clinical views
-- json columns compare as parsed JSON
-- Patients with an MR number, nested extension, geolocation and telecom.
SELECT * FROM stg_patient_full
