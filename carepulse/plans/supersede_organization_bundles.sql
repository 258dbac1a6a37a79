-- Bundles flagged when a strictly later load delivers one of their Organization ids.
WITH rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raw_organization_id ORDER BY source_filename) AS rn FROM raw_organizations
    ) WHERE rn = 1
), times AS (
    SELECT load_id, min(datetime_loaded) AS load_time FROM raw_organizations GROUP BY load_id
), lists AS (
    SELECT raw_organization_id, load_id, json_extract(raw_bundle, '$.entry[*]') AS entry_list FROM rows
    WHERE json_valid(raw_bundle) AND json_type(raw_bundle, '$.entry') = 'ARRAY'
), ids AS (
    SELECT DISTINCT raw_organization_id, load_id, e ->> '$.resource.id' AS entity_id
    FROM (SELECT raw_organization_id, load_id, unnest(entry_list) AS e FROM lists)
    WHERE e ->> '$.resource.resourceType' = 'Organization' AND e ->> '$.resource.id' IS NOT NULL
), timed AS (
    SELECT i.*, t.load_time FROM ids i JOIN times t USING (load_id)
), later AS (
    SELECT DISTINCT a.raw_organization_id FROM timed a JOIN timed c ON a.entity_id = c.entity_id AND c.load_time > a.load_time
)
SELECT r.raw_organization_id, r.load_id, r.source_filename, (r.is_superseded OR l.raw_organization_id IS NOT NULL) AS is_superseded
FROM rows r LEFT JOIN later l USING (raw_organization_id)
