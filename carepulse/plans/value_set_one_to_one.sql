-- Value-set names with several OIDs, and OIDs with several names.
SELECT 'name_maps_to_multiple_oids' AS violation_type, value_set_name AS value,
       count(DISTINCT value_set_oid) AS cardinality
FROM value_sets WHERE value_set_name IS NOT NULL AND value_set_oid IS NOT NULL
GROUP BY value_set_name HAVING count(DISTINCT value_set_oid) > 1
UNION ALL
SELECT 'oid_maps_to_multiple_names', value_set_oid, count(DISTINCT value_set_name)
FROM value_sets WHERE value_set_name IS NOT NULL AND value_set_oid IS NOT NULL
GROUP BY value_set_oid HAVING count(DISTINCT value_set_name) > 1
