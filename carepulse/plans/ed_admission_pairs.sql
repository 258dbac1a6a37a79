-- uses clinical views
-- Inpatient stays starting within 24 hours after each ED departure.
SELECT *, CAST(epoch(admission_start) - epoch(ed_departure) AS BIGINT) AS gap_seconds FROM admission_pairs
