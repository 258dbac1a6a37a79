-- Routed landing files that no raw row of their feed has loaded.
WITH routed AS (
    SELECT path, file_name,
           CASE WHEN contains(file_name, 'hospitalInformation') THEN 'organization'
                WHEN contains(file_name, 'practitionerInformation') THEN 'practitioner'
                ELSE 'patient' END AS feed, length, modified_at
    FROM landing_files WHERE suffix(file_name, '.json')
), loaded AS (
    SELECT 'patient' AS feed, source_filename FROM raw_bundles
    UNION SELECT 'organization', source_filename FROM raw_organizations
    UNION SELECT 'practitioner', source_filename FROM raw_practitioners
)
SELECT * FROM routed r
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.feed = r.feed AND l.source_filename = r.file_name)
