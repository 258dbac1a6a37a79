-- JSON landing files with their feed, by case-sensitive name rules.
SELECT path, file_name,
       CASE WHEN contains(file_name, 'hospitalInformation') THEN 'organization'
            WHEN contains(file_name, 'practitionerInformation') THEN 'practitioner'
            ELSE 'patient' END AS feed,
       length, modified_at
FROM landing_files WHERE suffix(file_name, '.json')
