-- FHIR system URIs and codes of the Diabetes value set.
SELECT DISTINCT cs.fhir_uri, vs.code
FROM value_sets vs JOIN code_systems cs ON vs.code_system_oid = cs.vsac_oid
WHERE vs.value_set_oid = '2.16.840.1.113883.3.464.1003.103.12.1001'
