-- uses clinical views
-- Patients delivered in two or more raw bundles.
SELECT p.patient_id, count(DISTINCT p.raw_bundle_id) AS bundle_count, count(DISTINCT p.load_id) AS load_count,
       min(b.datetime_loaded) AS first_loaded_at, max(b.datetime_loaded) AS last_loaded_at,
       count(*) FILTER (WHERE NOT f.is_superseded) AS current_count
FROM bundle_patient_ids p JOIN bundle_rows b USING (raw_bundle_id) JOIN patient_flags f USING (raw_bundle_id)
GROUP BY p.patient_id
HAVING count(DISTINCT p.raw_bundle_id) >= 2
