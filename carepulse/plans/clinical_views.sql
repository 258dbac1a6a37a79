-- Reference definitions, in DuckDB SQL, of the clinical models over the raw
-- tables.  They restate the models' rules directly on the JSON text so that
-- tests can compare the Spark jobs with an independent computation.
-- Period: 2024-01-01 to 2024-12-31.
WITH
bundle_rows AS MATERIALIZED (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raw_bundle_id ORDER BY source_filename) AS rn
        FROM raw_bundles
    ) WHERE rn = 1
),
load_times AS (
    SELECT load_id, min(datetime_loaded) AS load_time FROM raw_bundles GROUP BY load_id
),
bundle_entry_lists AS MATERIALIZED (
    -- The entry array is extracted once per document, then unnested.
    SELECT raw_bundle_id, load_id, json_extract(raw_bundle, '$.entry[*]') AS entry_list
    FROM bundle_rows
    WHERE json_valid(raw_bundle) AND json_type(raw_bundle, '$.entry') = 'ARRAY'
),
raw_entries AS MATERIALIZED (
    SELECT raw_bundle_id, load_id,
           CAST(generate_subscripts(entry_list, 1) - 1 AS BIGINT) AS entry_index,
           unnest(entry_list) AS e
    FROM bundle_entry_lists
),
bundle_patient_ids AS MATERIALIZED (
    SELECT DISTINCT raw_bundle_id, load_id, e ->> '$.resource.id' AS patient_id
    FROM raw_entries
    WHERE e ->> '$.resource.resourceType' = 'Patient' AND e ->> '$.resource.id' IS NOT NULL
),
timed_patient_ids AS (
    SELECT p.*, t.load_time FROM bundle_patient_ids p JOIN load_times t USING (load_id)
),
later_copies AS (
    SELECT DISTINCT a.raw_bundle_id
    FROM timed_patient_ids a JOIN timed_patient_ids c
      ON a.patient_id = c.patient_id AND c.load_time > a.load_time
),
patient_flags AS MATERIALIZED (
    SELECT b.raw_bundle_id, b.load_id, b.source_filename,
           (b.is_superseded OR l.raw_bundle_id IS NOT NULL) AS is_superseded
    FROM bundle_rows b LEFT JOIN later_copies l USING (raw_bundle_id)
),
current_bundles AS MATERIALIZED (
    SELECT b.* REPLACE (false AS is_superseded)
    FROM bundle_rows b JOIN patient_flags f USING (raw_bundle_id)
    WHERE NOT f.is_superseded
),
entries AS MATERIALIZED (
    SELECT x.raw_bundle_id, x.entry_index,
           x.e -> '$.resource' AS r,
           x.e ->> '$.resource.resourceType' AS resource_type,
           x.e ->> '$.resource.id' AS resource_id,
           c.source_filename, c.datetime_loaded AS loaded_at
    FROM raw_entries x JOIN current_bundles c USING (raw_bundle_id)
),
patient_resources AS (
    SELECT r, source_filename, loaded_at FROM entries WHERE resource_type = 'Patient'
),
complete_patients AS (
    SELECT p.* FROM patient_resources p
    WHERE EXISTS (SELECT 1 FROM json_each(p.r, '$.identifier') i
                  WHERE i.value ->> '$.type.coding[0].code' = 'MR')
      AND EXISTS (SELECT 1 FROM json_each(p.r, '$.extension') x
                  WHERE json_array_length(x.value, '$.extension') > 0)
      AND EXISTS (SELECT 1 FROM json_each(p.r, '$.address[0].extension') g
                  WHERE (g.value ->> '$.url') LIKE '%geolocation%'
                    AND json_array_length(g.value, '$.extension') > 0)
      AND json_array_length(p.r, '$.telecom') > 0
),
stg_patient_core AS MATERIALIZED (
    SELECT
        p.r ->> '$.id' AS patient_id,
        m.mrn AS medical_record_number,
        CASE WHEN regexp_matches(p.r ->> '$.birthDate', '^\d{4}-\d{2}-\d{2}$')
             THEN TRY_CAST(p.r ->> '$.birthDate' AS DATE) END AS birth_date,
        p.r ->> '$.gender' AS gender,
        (SELECT max(t.value ->> '$.valueString')
           FROM json_each(p.r, '$.extension') x, json_each(x.value, '$.extension') t
          WHERE (x.value ->> '$.url') LIKE '%us-core-race%' AND t.value ->> '$.url' = 'text') AS race,
        (SELECT max(t.value ->> '$.valueString')
           FROM json_each(p.r, '$.extension') x, json_each(x.value, '$.extension') t
          WHERE (x.value ->> '$.url') LIKE '%us-core-ethnicity%' AND t.value ->> '$.url' = 'text') AS ethnicity,
        ((p.r ->> '$.deceasedDateTime') IS NOT NULL
          OR coalesce(TRY_CAST(p.r ->> '$.deceasedBoolean' AS BOOLEAN), false)) AS is_deceased,
        p.source_filename, p.loaded_at
    FROM complete_patients p,
         (SELECT DISTINCT i.value ->> '$.value' AS mrn
            FROM json_each(p.r, '$.identifier') i
           WHERE i.value ->> '$.type.coding[0].code' = 'MR') m
),
stg_condition_min AS MATERIALIZED (
    SELECT
        r ->> '$.id' AS condition_id,
        split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
        r ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
        r ->> '$.verificationStatus.coding[0].code' AS verification_status,
        r ->> '$.code.coding[0].code' AS condition_code,
        r ->> '$.code.coding[0].system' AS condition_code_system,
        TRY_CAST(coalesce(r ->> '$.onsetDateTime', r ->> '$.onsetPeriod.start') AS TIMESTAMPTZ) AS onset_datetime
    FROM entries WHERE resource_type = 'Condition'
),
stg_medication_request_min AS MATERIALIZED (
    SELECT
        r ->> '$.id' AS medication_request_id,
        split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
        r ->> '$.status' AS status
    FROM entries WHERE resource_type = 'MedicationRequest'
),
code_map AS (
    SELECT DISTINCT vs.value_set_oid, cs.fhir_uri, vs.code
    FROM value_sets vs JOIN code_systems cs ON vs.code_system_oid = cs.vsac_oid
),
diabetic_patients AS (
    SELECT DISTINCT c.patient_id
    FROM stg_condition_min c JOIN code_map m
      ON m.value_set_oid = '2.16.840.1.113883.3.464.1003.103.12.1001'
     AND c.condition_code_system = m.fhir_uri AND c.condition_code = m.code
    WHERE c.verification_status = 'confirmed'
      AND c.clinical_status IN ('active', 'recurrence', 'relapse')
),
dim_patient_min AS MATERIALIZED (
    SELECT s.*, (d.patient_id IS NOT NULL) AS is_diabetic
    FROM stg_patient_core s LEFT JOIN diabetic_patients d USING (patient_id)
),
stg_encounter_min AS MATERIALIZED (
    SELECT
        r ->> '$.id' AS encounter_id,
        split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
        r ->> '$.status' AS status,
        r ->> '$.class.code' AS encounter_class_code,
        r ->> '$.type[0].coding[0].code' AS type_code,
        r ->> '$.type[0].coding[0].system' AS type_system,
        TRY_CAST(r ->> '$.period.start' AS TIMESTAMPTZ) AS encounter_start,
        TRY_CAST(r ->> '$.period.end' AS TIMESTAMPTZ) AS encounter_end,
        TRY_CAST(substr(r ->> '$.period.start', 1, 10) AS DATE) AS encounter_start_date,
        CAST(floor(epoch(TRY_CAST(r ->> '$.period.end' AS TIMESTAMPTZ)) / 60)
             - floor(epoch(TRY_CAST(r ->> '$.period.start' AS TIMESTAMPTZ)) / 60) AS BIGINT)
            AS encounter_duration_minutes,
        split_part(r ->> '$.serviceProvider.reference', '|', 2) AS service_provider_id,
        r ->> '$.serviceProvider.display' AS service_provider_display,
        r ->> '$.hospitalization.dischargeDisposition.coding[0].code' AS discharge_disposition_code,
        coalesce(r ->> '$.class.code' = 'EMER', false) AS is_ed_encounter,
        coalesce(r ->> '$.class.code' = 'IMP', false) AS is_inpatient_encounter
    FROM entries
    WHERE resource_type = 'Encounter' AND r ->> '$.status' = 'finished'
      AND json_array_length(r, '$.participant') > 0
),
stg_observation_min AS MATERIALIZED (
    SELECT
        r ->> '$.id' AS observation_id,
        split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
        r ->> '$.status' AS status,
        r ->> '$.code.coding[0].code' AS observation_code,
        r ->> '$.code.coding[0].system' AS observation_code_system,
        TRY_CAST(coalesce(r ->> '$.effectiveDateTime', r ->> '$.effectivePeriod.start') AS TIMESTAMPTZ)
            AS effective_datetime,
        TRY_CAST(substr(coalesce(r ->> '$.effectiveDateTime', r ->> '$.effectivePeriod.start'), 1, 10) AS DATE)
            AS effective_date,
        TRY_CAST(r ->> '$.valueQuantity.value' AS DOUBLE) AS value_quantity,
        r ->> '$.dataAbsentReason.coding[0].code' AS data_absent_reason_code
    FROM entries WHERE resource_type = 'Observation'
),
qualifying_patients AS (
    SELECT DISTINCT patient_id FROM stg_encounter_min
    WHERE status = 'finished'
      AND encounter_start_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND encounter_class_code IN ('AMB', 'EMER', 'IMP', 'OBSENC')
),
denominator AS (
    SELECT DISTINCT d.patient_id, d.birth_date, d.gender, d.race, d.ethnicity
    FROM dim_patient_min d JOIN qualifying_patients q USING (patient_id)
    WHERE d.is_diabetic AND NOT d.is_deceased
      AND (2024 - year(d.birth_date)) BETWEEN 18 AND 75
),
hba1c_candidates AS MATERIALIZED (
    SELECT o.observation_id, o.patient_id, o.effective_datetime, o.effective_date,
           o.value_quantity, o.data_absent_reason_code
    FROM stg_observation_min o LEFT JOIN dim_patient_min d USING (patient_id)
    WHERE o.status = 'final'
      AND o.effective_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND EXISTS (SELECT 1 FROM code_map m
                   WHERE m.value_set_oid = '2.16.840.1.113883.3.464.1003.198.12.1013'
                     AND m.fhir_uri = o.observation_code_system AND m.code = o.observation_code)
),
latest_hba1c AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id
                                     ORDER BY effective_datetime DESC NULLS LAST, observation_id DESC) AS rn
        FROM hba1c_candidates
    ) WHERE rn = 1
),
measure_cms122 AS MATERIALIZED (
    SELECT d.*,
        CASE WHEN l.patient_id IS NULL THEN 'NO_RESULT'
             WHEN l.value_quantity > 9.0 THEN 'POOR_CONTROL'
             WHEN l.value_quantity IS NULL AND l.data_absent_reason_code IS NOT NULL THEN 'ABSENT_RESULT'
        END AS numerator_reason,
        l.value_quantity AS hba1c_value,
        l.effective_datetime AS hba1c_date,
        l.data_absent_reason_code
    FROM denominator d LEFT JOIN latest_hba1c l USING (patient_id)
),
fact_encounter_min AS MATERIALIZED (
    SELECT e.* FROM stg_encounter_min e LEFT JOIN dim_patient_min d USING (patient_id)
),
ed_visits AS MATERIALIZED (
    SELECT DISTINCT e.encounter_id AS ed_encounter_id, e.patient_id, e.encounter_start AS ed_arrival,
           e.encounter_end AS ed_departure, e.encounter_duration_minutes AS ed_time_minutes,
           e.service_provider_id, e.service_provider_display, e.discharge_disposition_code
    FROM fact_encounter_min e
    WHERE e.status = 'finished'
      AND e.encounter_start_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND e.encounter_duration_minutes > 0
      AND (e.is_ed_encounter OR EXISTS (
            SELECT 1 FROM code_map m
             WHERE m.value_set_oid = '2.16.840.1.113883.3.464.1003.101.12.1010'
               AND m.fhir_uri = e.type_system AND m.code = e.type_code))
),
admission_pairs AS MATERIALIZED (
    SELECT DISTINCT v.ed_encounter_id, a.encounter_id AS admission_encounter_id, v.patient_id,
           v.ed_departure, a.encounter_start AS admission_start
    FROM ed_visits v JOIN fact_encounter_min a
      ON a.patient_id = v.patient_id AND a.is_inpatient_encounter
     AND a.encounter_start BETWEEN v.ed_departure AND v.ed_departure + INTERVAL 24 HOUR
),
admitted_visits AS MATERIALIZED (
    SELECT DISTINCT ed_encounter_id, patient_id, ed_arrival, ed_departure, ed_time_minutes,
           service_provider_id, service_provider_display
    FROM ed_visits v
    WHERE EXISTS (SELECT 1 FROM admission_pairs p
                   WHERE p.ed_encounter_id = v.ed_encounter_id AND p.patient_id = v.patient_id
                     AND p.ed_departure = v.ed_departure)
),
diag_funnel AS (
    SELECT 1 AS step_order, 'All patients' AS step, count(*) AS patient_count FROM dim_patient_min
    UNION ALL SELECT 2, 'Diabetic diagnosis', count(*) FILTER (WHERE is_diabetic) FROM dim_patient_min
    UNION ALL SELECT 3, 'Alive', count(*) FILTER (WHERE is_diabetic AND NOT is_deceased) FROM dim_patient_min
    UNION ALL SELECT 4, 'Age 18-75', count(*) FILTER (
        WHERE is_diabetic AND NOT is_deceased AND (2024 - year(birth_date)) BETWEEN 18 AND 75) FROM dim_patient_min
    UNION ALL SELECT 5, 'Qualifying encounter in 2024', count(DISTINCT patient_id) FILTER (
        WHERE is_diabetic AND NOT is_deceased AND (2024 - year(birth_date)) BETWEEN 18 AND 75
          AND patient_id IN (SELECT patient_id FROM qualifying_patients)) FROM dim_patient_min
    UNION ALL SELECT 6, 'Final denominator', count(*) FROM measure_cms122
),
diag_breakdown AS (
    SELECT coalesce(numerator_reason, 'CONTROLLED (not in numerator)') AS category,
           count(*) AS patient_count,
           CAST(round(CAST(count(*) * 100 AS DECIMAL(38, 6)) / sum(count(*)) OVER (), 1) AS DOUBLE) AS pct
    FROM measure_cms122 GROUP BY 1
),
diag_distribution AS (
    SELECT count(*) AS tested_patients, avg(hba1c_value) AS mean_hba1c,
           CAST(quantile_cont(hba1c_value, 0.5) AS DOUBLE) AS median_hba1c,
           min(hba1c_value) AS min_hba1c, max(hba1c_value) AS max_hba1c,
           CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hba1c_value > 9.0) * 100.0 / count(*) END AS pct_above_9
    FROM measure_cms122 WHERE hba1c_value IS NOT NULL
),
diag_rate AS (
    SELECT count(*) AS denominator,
           count(*) FILTER (WHERE numerator_reason = 'NO_RESULT') AS no_result,
           count(*) FILTER (WHERE hba1c_value > 9.0) AS poor_tested,
           count(*) FILTER (WHERE numerator_reason = 'ABSENT_RESULT') AS absent_result,
           count(*) FILTER (WHERE numerator_reason IS NOT NULL) AS numerator,
           CASE WHEN count(*) > 0
                THEN count(*) FILTER (WHERE numerator_reason IS NOT NULL) * 100.0 / count(*) END AS rate
    FROM measure_cms122
),
diag_denominator_audit AS (
    SELECT i.independent_count, m.measure_rows, i.independent_count = m.measure_rows AS matches
    FROM (SELECT count(DISTINCT patient_id) AS independent_count FROM dim_patient_min
          WHERE is_diabetic AND NOT is_deceased AND (2024 - year(birth_date)) BETWEEN 18 AND 75
            AND patient_id IN (SELECT patient_id FROM qualifying_patients)) i,
         (SELECT count(*) AS measure_rows FROM measure_cms122) m
),
diag_numerator_audit AS (
    SELECT DISTINCT m.patient_id, 'no_result_has_candidates' AS violation_type, p.n AS detail_count
    FROM measure_cms122 m
    JOIN (SELECT patient_id, count(*) AS n FROM hba1c_candidates GROUP BY patient_id) p USING (patient_id)
    WHERE m.numerator_reason = 'NO_RESULT'
    UNION ALL
    SELECT DISTINCT patient_id, 'poor_control_not_above_9', CAST(NULL AS BIGINT)
    FROM measure_cms122
    WHERE numerator_reason = 'POOR_CONTROL' AND (hba1c_value IS NULL OR hba1c_value <= 9.0)
    UNION ALL
    SELECT DISTINCT m.patient_id, 'missed_poor_control', CAST(NULL AS BIGINT)
    FROM measure_cms122 m LEFT JOIN latest_hba1c l USING (patient_id)
    WHERE m.numerator_reason IS NULL AND (l.value_quantity > 9.0 OR l.patient_id IS NULL)
),
stg_patient_full AS MATERIALIZED (
SELECT p.r ->> '$.id' AS patient_id, m.mrn AS medical_record_number,
  p.r ->> '$.name[0].given[0]' AS first_name, p.r ->> '$.name[0].family' AS last_name,
  p.r ->> '$.name[0].prefix[0]' AS name_prefix,
  CASE WHEN regexp_matches(p.r ->> '$.birthDate', '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(p.r ->> '$.birthDate' AS DATE) END AS birth_date,
  p.r ->> '$.gender' AS gender,
  (SELECT max(x.value ->> '$.valueCode') FROM json_each(p.r, '$.extension') x WHERE (x.value ->> '$.url') LIKE '%us-core-birthsex%') AS birth_sex,
  (SELECT max(t.value ->> '$.valueString') FROM json_each(p.r, '$.extension') x, json_each(x.value, '$.extension') t
    WHERE (x.value ->> '$.url') LIKE '%us-core-race%' AND t.value ->> '$.url' = 'text') AS race,
  (SELECT max(t.value ->> '$.valueString') FROM json_each(p.r, '$.extension') x, json_each(x.value, '$.extension') t
    WHERE (x.value ->> '$.url') LIKE '%us-core-ethnicity%' AND t.value ->> '$.url' = 'text') AS ethnicity,
  p.r ->> '$.communication[0].language.coding[0].code' AS primary_language_code,
  p.r ->> '$.maritalStatus.coding[0].code' AS marital_status_code,
  p.r ->> '$.maritalStatus.coding[0].display' AS marital_status_display,
  ((p.r ->> '$.deceasedDateTime') IS NOT NULL OR coalesce(TRY_CAST(p.r ->> '$.deceasedBoolean' AS BOOLEAN), false)) AS is_deceased,
  TRY_CAST(p.r ->> '$.deceasedDateTime' AS TIMESTAMPTZ) AS deceased_datetime,
  TRY_CAST(p.r ->> '$.multipleBirthBoolean' AS BOOLEAN) AS is_multiple_birth,
  p.r ->> '$.address[0].line[0]' AS address_line_1, p.r ->> '$.address[0].city' AS city,
  p.r ->> '$.address[0].state' AS state, p.r ->> '$.address[0].postalCode' AS postal_code,
  p.r ->> '$.address[0].country' AS country,
  (SELECT max(TRY_CAST(t.value ->> '$.valueDecimal' AS DOUBLE)) FROM json_each(p.r, '$.address[0].extension') x, json_each(x.value, '$.extension') t
    WHERE (x.value ->> '$.url') LIKE '%geolocation%' AND t.value ->> '$.url' = 'latitude') AS latitude,
  (SELECT max(TRY_CAST(t.value ->> '$.valueDecimal' AS DOUBLE)) FROM json_each(p.r, '$.address[0].extension') x, json_each(x.value, '$.extension') t
    WHERE (x.value ->> '$.url') LIKE '%geolocation%' AND t.value ->> '$.url' = 'longitude') AS longitude,
  (SELECT max(x.value ->> '$.value') FROM json_each(p.r, '$.telecom') x WHERE x.value ->> '$.system' = 'phone') AS phone,
  p.r ->> '$.meta.profile[0]' AS fhir_profile,
  p.r -> '$.identifier' AS identifiers_json,
  p.source_filename, p.loaded_at
FROM complete_patients p,
  (SELECT DISTINCT i.value ->> '$.value' AS mrn FROM json_each(p.r, '$.identifier') i WHERE i.value ->> '$.type.coding[0].code' = 'MR') m
),
stg_encounter_full AS MATERIALIZED (
SELECT r ->> '$.id' AS encounter_id, split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
  r ->> '$.status' AS status, r ->> '$.class.code' AS encounter_class_code, r ->> '$.class.system' AS encounter_class_system,
  r ->> '$.type[0].coding[0].code' AS type_code, r ->> '$.type[0].coding[0].display' AS type_display,
  r ->> '$.type[0].coding[0].system' AS type_system, r -> '$.type[0].coding' AS type_codings_json,
  TRY_CAST(r ->> '$.period.start' AS TIMESTAMPTZ) AS encounter_start, TRY_CAST(r ->> '$.period.end' AS TIMESTAMPTZ) AS encounter_end,
  TRY_CAST(substr(r ->> '$.period.start', 1, 10) AS DATE) AS encounter_start_date,
  CAST(floor(epoch(TRY_CAST(r ->> '$.period.end' AS TIMESTAMPTZ)) / 60) - floor(epoch(TRY_CAST(r ->> '$.period.start' AS TIMESTAMPTZ)) / 60) AS BIGINT) AS encounter_duration_minutes,
  r ->> '$.reasonCode[0].coding[0].code' AS reason_code, r ->> '$.reasonCode[0].coding[0].display' AS reason_display,
  r ->> '$.reasonCode[0].coding[0].system' AS reason_system,
  (SELECT max(split_part(x.value ->> '$.individual.reference', '|', 2)) FROM json_each(r, '$.participant') x WHERE x.value ->> '$.type[0].coding[0].code' = 'PPRF') AS practitioner_npi,
  (SELECT max(x.value ->> '$.individual.display') FROM json_each(r, '$.participant') x WHERE x.value ->> '$.type[0].coding[0].code' = 'PPRF') AS practitioner_display,
  split_part(r ->> '$.serviceProvider.reference', '|', 2) AS service_provider_id, r ->> '$.serviceProvider.display' AS service_provider_display,
  r ->> '$.location[0].location.display' AS location_display,
  r ->> '$.hospitalization.dischargeDisposition.coding[0].code' AS discharge_disposition_code,
  r ->> '$.hospitalization.dischargeDisposition.coding[0].display' AS discharge_disposition_display,
  r ->> '$.diagnosis[0].condition.reference' AS primary_diagnosis_reference,
  r ->> '$.diagnosis[0].use.coding[0].code' AS primary_diagnosis_use_code,
  coalesce(r ->> '$.class.code' = 'EMER', false) AS is_ed_encounter, coalesce(r ->> '$.class.code' = 'IMP', false) AS is_inpatient_encounter,
  r -> '$.type' AS types_json, r -> '$.reasonCode' AS reason_codes_json,
  r -> '$.participant' AS participants_json, r -> '$.location' AS locations_json,
  r -> '$.diagnosis' AS diagnoses_json,
  source_filename, loaded_at
FROM entries WHERE resource_type = 'Encounter' AND r ->> '$.status' = 'finished' AND json_array_length(r, '$.participant') > 0
),
stg_condition_full AS MATERIALIZED (
SELECT r ->> '$.id' AS condition_id, split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
  r ->> '$.clinicalStatus.coding[0].code' AS clinical_status, r ->> '$.verificationStatus.coding[0].code' AS verification_status,
  r ->> '$.code.coding[0].code' AS condition_code, r ->> '$.code.coding[0].display' AS condition_display,
  r ->> '$.code.coding[0].system' AS condition_code_system, r ->> '$.code.text' AS condition_text, r -> '$.code.coding' AS condition_codings_json,
  TRY_CAST(coalesce(r ->> '$.onsetDateTime', r ->> '$.onsetPeriod.start') AS TIMESTAMPTZ) AS onset_datetime,
  TRY_CAST(coalesce(r ->> '$.abatementDateTime', r ->> '$.abatementPeriod.start') AS TIMESTAMPTZ) AS abatement_datetime,
  TRY_CAST(r ->> '$.recordedDate' AS TIMESTAMPTZ) AS recorded_date,
  r ->> '$.category[0].coding[0].code' AS category_code, r ->> '$.category[0].coding[0].display' AS category_display,
  split_part(r ->> '$.encounter.reference', 'urn:uuid:', 2) AS encounter_id,
  coalesce(r ->> '$.verificationStatus.coding[0].code' = 'confirmed' AND r ->> '$.clinicalStatus.coding[0].code' IN ('active','recurrence','relapse'), false) AS is_active_confirmed,
  r -> '$.code.coding' AS codings_json, r -> '$.category' AS categories_json,
  source_filename, loaded_at
FROM entries WHERE resource_type = 'Condition'
),
stg_observation_full AS MATERIALIZED (
SELECT r ->> '$.id' AS observation_id, split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
  split_part(r ->> '$.encounter.reference', 'urn:uuid:', 2) AS encounter_id, r ->> '$.status' AS status,
  r ->> '$.code.coding[0].code' AS observation_code, r ->> '$.code.coding[0].display' AS observation_display,
  r ->> '$.code.coding[0].system' AS observation_code_system, r ->> '$.code.text' AS observation_text, r -> '$.code.coding' AS observation_codings_json,
  r ->> '$.category[0].coding[0].code' AS category_code, r ->> '$.category[0].coding[0].display' AS category_display,
  TRY_CAST(coalesce(r ->> '$.effectiveDateTime', r ->> '$.effectivePeriod.start') AS TIMESTAMPTZ) AS effective_datetime,
  TRY_CAST(substr(coalesce(r ->> '$.effectiveDateTime', r ->> '$.effectivePeriod.start'), 1, 10) AS DATE) AS effective_date,
  TRY_CAST(r ->> '$.issued' AS TIMESTAMPTZ) AS issued_datetime,
  TRY_CAST(r ->> '$.valueQuantity.value' AS DOUBLE) AS value_quantity, r ->> '$.valueQuantity.unit' AS value_unit,
  r ->> '$.valueQuantity.system' AS value_unit_system, r ->> '$.valueQuantity.code' AS value_unit_code,
  r ->> '$.valueCodeableConcept.coding[0].code' AS value_concept_code, r ->> '$.valueCodeableConcept.coding[0].display' AS value_concept_display,
  r ->> '$.valueCodeableConcept.coding[0].system' AS value_concept_system, r ->> '$.valueString' AS value_string,
  r ->> '$.dataAbsentReason.coding[0].code' AS data_absent_reason_code, r ->> '$.dataAbsentReason.coding[0].display' AS data_absent_reason_display,
  r ->> '$.interpretation[0].coding[0].code' AS interpretation_code, r ->> '$.interpretation[0].coding[0].display' AS interpretation_display,
  TRY_CAST(r ->> '$.referenceRange[0].low.value' AS DOUBLE) AS reference_range_low,
  TRY_CAST(r ->> '$.referenceRange[0].high.value' AS DOUBLE) AS reference_range_high,
  coalesce(r ->> '$.code.coding[0].code' IN ('4548-4', '17856-6', '59261-8'), false) AS is_hba1c,
  source_filename, loaded_at
FROM entries WHERE resource_type = 'Observation'
),
stg_medication_request_full AS MATERIALIZED (
SELECT r ->> '$.id' AS medication_request_id, split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
  split_part(r ->> '$.encounter.reference', 'urn:uuid:', 2) AS encounter_id, r ->> '$.status' AS status, r ->> '$.intent' AS intent,
  r ->> '$.medicationCodeableConcept.coding[0].code' AS medication_code, r ->> '$.medicationCodeableConcept.coding[0].display' AS medication_display,
  r ->> '$.medicationCodeableConcept.coding[0].system' AS medication_code_system, r ->> '$.medicationCodeableConcept.text' AS medication_text, r -> '$.medicationCodeableConcept.coding' AS medication_codings_json,
  TRY_CAST(r ->> '$.authoredOn' AS TIMESTAMPTZ) AS authored_on,
  split_part(r ->> '$.requester.reference', '|', 2) AS requester_npi, r ->> '$.requester.display' AS requester_display,
  r ->> '$.dosageInstruction[0].text' AS dosage_text,
  CAST(round(TRY_CAST(r ->> '$.dosageInstruction[0].timing.repeat.frequency' AS DOUBLE)) AS BIGINT) AS dosage_frequency,
  TRY_CAST(r ->> '$.dosageInstruction[0].timing.repeat.period' AS DOUBLE) AS dosage_period,
  r ->> '$.dosageInstruction[0].timing.repeat.periodUnit' AS dosage_period_unit,
  TRY_CAST(r ->> '$.dosageInstruction[0].doseAndRate[0].doseQuantity.value' AS DOUBLE) AS dose_quantity_value,
  r ->> '$.dosageInstruction[0].doseAndRate[0].doseQuantity.unit' AS dose_quantity_unit,
  CAST(round(TRY_CAST(r ->> '$.dispenseRequest.numberOfRepeatsAllowed' AS DOUBLE)) AS BIGINT) AS refills_allowed,
  TRY_CAST(r ->> '$.dispenseRequest.quantity.value' AS DOUBLE) AS dispense_quantity, r ->> '$.dispenseRequest.quantity.unit' AS dispense_quantity_unit,
  TRY_CAST(r ->> '$.dispenseRequest.validityPeriod.start' AS TIMESTAMPTZ) AS validity_start,
  TRY_CAST(r ->> '$.dispenseRequest.validityPeriod.end' AS TIMESTAMPTZ) AS validity_end,
  r ->> '$.reasonCode[0].coding[0].code' AS reason_code, r ->> '$.reasonCode[0].coding[0].display' AS reason_display,
  r ->> '$.reasonCode[0].coding[0].system' AS reason_system,
  r -> '$.dosageInstruction' AS dosage_instructions_json, r -> '$.reasonCode' AS reason_codes_json,
  source_filename, loaded_at
FROM entries WHERE resource_type = 'MedicationRequest'
),
dim_patient_full AS MATERIALIZED (
    SELECT s.*, (d.patient_id IS NOT NULL) AS is_diabetic
    FROM stg_patient_full s LEFT JOIN diabetic_patients d USING (patient_id)
)
