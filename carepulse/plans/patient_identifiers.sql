-- uses clinical views
-- Distinct MR identifiers per patient, with the greatest system.
SELECT p.r ->> '$.id' AS patient_id, i.value ->> '$.value' AS identifier_value,
       max(i.value ->> '$.system') AS identifier_system
FROM patient_resources p, json_each(p.r, '$.identifier') i
WHERE i.value ->> '$.type.coding[0].code' = 'MR' AND (i.value ->> '$.value') IS NOT NULL
GROUP BY 1, 2
