-- Files and bytes per feed, every feed present.
WITH routed AS (
    SELECT CASE WHEN contains(file_name, 'hospitalInformation') THEN 'organization'
                WHEN contains(file_name, 'practitionerInformation') THEN 'practitioner'
                ELSE 'patient' END AS feed, length
    FROM landing_files WHERE suffix(file_name, '.json')
)
SELECT f.feed, count(r.feed) AS file_count, CAST(coalesce(sum(r.length), 0) AS BIGINT) AS total_bytes
FROM (VALUES ('organization'), ('practitioner'), ('patient')) f(feed) LEFT JOIN routed r USING (feed)
GROUP BY f.feed
