-- Row counts and distinct rows of the two terminology seeds, all columns as text.
SELECT 'value_sets' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT value_set_oid, value_set_name, code, code_system_oid, code_system_name,
                                              code_description, expansion_version FROM value_sets)) AS distinct_rows
FROM value_sets
UNION ALL
SELECT 'code_systems', count(*), (SELECT count(*) FROM (SELECT DISTINCT fhir_uri, vsac_oid, code_system_name FROM code_systems))
FROM code_systems
