-- uses clinical views
-- Resources per FHIR type across current bundles.
SELECT resource_type, count(*) AS resource_count, count(DISTINCT resource_id) AS distinct_resource_ids,
       count(DISTINCT raw_bundle_id) AS bundle_count
FROM entries GROUP BY resource_type
