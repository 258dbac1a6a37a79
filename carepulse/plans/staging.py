"""Staging models: typed, flat tables of the five modelled FHIR resource types.

Each model is a single ``select`` over the stored entries of one type.  Values
inside arrays (birth sex, phone, primary performer, race) are found with
higher-order functions inside the row, so flattening needs no join, no
explode across arrays and no shuffle.  Only the patient model explodes, once,
over its distinct medical record numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import fhir
from carepulse.functions.time import minutes_between
from carepulse.plans.bundles import resources_of


def _res() -> Column:
    """The resource variant column of an entry row."""
    return F.col("resource")


# LOINC codes that flag an observation as an HbA1c result in staging.
HBA1C_LOINC_CODES = ["4548-4", "17856-6", "59261-8"]

# Clinical statuses that, with verification status 'confirmed', make a condition active.
ACTIVE_CLINICAL_STATUSES = ["active", "recurrence", "relapse"]


def _cc(path: str, field: str) -> Column:
    return fhir.coding(_res(), path, field)


def _lineage(carry: tuple[str, ...] = ()) -> list[Column]:
    """The entry's file and load time, and the other entry columns that a caller wants kept."""
    return [F.col(c) for c in ("source_filename", "loaded_at", *carry)]


def _url_contains(fragment: str):
    return lambda x: F.contains(fhir.text(x, "$.url"), F.lit(fragment))


def _url_is(value: str):
    return lambda x: fhir.text(x, "$.url") == value


def first_address(resource: Column) -> dict[str, Column]:
    """Street line, city, state, postal code and country of the first address."""
    paths = {"address_line_1": "line[0]", "city": "city", "state": "state", "postal_code": "postalCode", "country": "country"}
    return {name: fhir.text(resource, f"$.address[0].{path}").alias(name) for name, path in paths.items()}


def contact(resource: Column, system: str) -> Column:
    """The greatest contact value of one system, such as ``phone`` or ``email``."""
    return fhir.greatest_of(
        fhir.items(resource, "$.telecom"), lambda x: fhir.text(x, "$.system") == system, lambda x: fhir.text(x, "$.value")
    )


def patient_attributes() -> dict[str, Column]:
    """Demographics and contact data of a patient resource, by column name."""
    deceased = fhir.text(_res(), "$.deceasedDateTime").isNotNull() | F.coalesce(
        fhir.flag(_res(), "$.deceasedBoolean"), F.lit(False)
    )
    return {
        "first_name": fhir.text(_res(), "$.name[0].given[0]").alias("first_name"),
        "last_name": fhir.text(_res(), "$.name[0].family").alias("last_name"),
        "birth_date": fhir.strict_date(fhir.text(_res(), "$.birthDate")).alias("birth_date"),
        "gender": fhir.text(_res(), "$.gender").alias("gender"),
        "marital_status_code": _cc("$.maritalStatus", "code").alias("marital_status_code"),
        "is_deceased": deceased.alias("is_deceased"),
        **first_address(_res()),
        "phone": contact(_res(), "phone").alias("phone"),
    }


def stg_patient(
    entries: DataFrame, keep_incomplete: bool = False, compat: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Patients: one row per patient resource and distinct medical record number; equal rows come once.

    A patient without an MR identifier, without an extension that has nested
    extensions, without a geolocation on its first address, or without any
    telecom entry is left out, which defines the modelled population.
    ``keep_incomplete=True`` keeps such patients with NULLs instead.

    ``compat=True`` reproduces an older flattening for comparison with its
    outputs: ethnicity becomes the greatest ``text`` child of any extension
    whenever an ethnicity extension exists (so race ``White`` can win over
    ``Not Hispanic or Latino``).
    """
    pats = resources_of(entries, "Patient")
    identifiers = fhir.items(_res(), "$.identifier")
    extensions = fhir.items(_res(), "$.extension")
    address_ext = fhir.items(_res(), "$.address[0].extension")
    telecom = fhir.items(_res(), "$.telecom")

    def is_mr(x: Column) -> Column:
        return fhir.text(x, "$.type.coding[0].code") == "MR"

    mrns = F.array_distinct(F.transform(F.filter(identifiers, is_mr), lambda x: fhir.text(x, "$.value")))
    has_nested = fhir.exists_where(extensions, lambda x: fhir.non_empty(fhir.items(x, "$.extension")))
    has_geo = fhir.exists_where(
        address_ext,
        lambda x: F.contains(fhir.text(x, "$.url"), F.lit("geolocation"))
        & fhir.non_empty(fhir.items(x, "$.extension")),
    )
    complete = fhir.non_empty(mrns) & has_nested & has_geo & fhir.non_empty(telecom)

    def inner_text(outer: str) -> Column:
        vals = fhir.nested_values(
            extensions, _url_contains(outer), _url_is("text"), lambda x: fhir.text(x, "$.valueString")
        )
        return F.array_max(vals)

    def geo(name: str) -> Column:
        vals = fhir.nested_values(
            address_ext, _url_contains("geolocation"), _url_is(name), lambda x: fhir.number(x, "$.valueDecimal")
        )
        return F.array_max(vals)

    compat_ethnicity = F.when(
        fhir.exists_where(extensions, _url_contains("us-core-ethnicity")),
        F.array_max(
            fhir.nested_values(
                extensions, lambda x: F.lit(True), _url_is("text"), lambda x: fhir.text(x, "$.valueString")
            )
        ),
    )
    own = patient_attributes()
    rows = pats.where(F.lit(True) if keep_incomplete else complete)
    mrn_col = (
        F.explode_outer(F.when(fhir.non_empty(mrns), mrns))
        if keep_incomplete
        else F.explode(mrns)
    )
    return rows.select(
        fhir.text(_res(), "$.id").alias("patient_id"),
        mrn_col.alias("medical_record_number"),
        own["first_name"],
        own["last_name"],
        fhir.text(_res(), "$.name[0].prefix[0]").alias("name_prefix"),
        own["birth_date"],
        own["gender"],
        fhir.greatest_of(
            extensions, _url_contains("us-core-birthsex"), lambda x: fhir.text(x, "$.valueCode")
        ).alias("birth_sex"),
        inner_text("us-core-race").alias("race"),
        (compat_ethnicity if compat else inner_text("us-core-ethnicity")).alias("ethnicity"),
        _cc("$.communication[0].language", "code").alias("primary_language_code"),
        own["marital_status_code"],
        _cc("$.maritalStatus", "display").alias("marital_status_display"),
        own["is_deceased"],
        fhir.instant(_res(), "$.deceasedDateTime").alias("deceased_datetime"),
        fhir.flag(_res(), "$.multipleBirthBoolean").alias("is_multiple_birth"),
        own["address_line_1"],
        own["city"],
        own["state"],
        own["postal_code"],
        own["country"],
        geo("latitude").alias("latitude"),
        geo("longitude").alias("longitude"),
        own["phone"],
        fhir.text(_res(), "$.meta.profile[0]").alias("fhir_profile"),
        fhir.sub_document(_res(), "$.identifier").alias("identifiers_json"),
        *_lineage(carry),
    ).distinct()


def stg_encounter(
    entries: DataFrame, keep_incomplete: bool = False, compat: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Finished encounters that list at least one participant, one row per entry.

    ``compat=True`` returns encounters that are equal in every column once, as an older flattening did.
    """
    encs = resources_of(entries, "Encounter").where(fhir.text(_res(), "$.status") == "finished")
    participants = fhir.items(_res(), "$.participant")
    if not keep_incomplete:
        encs = encs.where(fhir.non_empty(participants))

    def is_pprf(p: Column) -> Column:
        return fhir.text(p, "$.type[0].coding[0].code") == "PPRF"

    start_text = fhir.text(_res(), "$.period.start")
    start = start_text.try_cast("timestamp")
    end = fhir.instant(_res(), "$.period.end")
    class_code = fhir.text(_res(), "$.class.code")
    out = encs.select(
        fhir.text(_res(), "$.id").alias("encounter_id"),
        fhir.uuid_ref(_res(), "$.subject").alias("patient_id"),
        fhir.text(_res(), "$.status").alias("status"),
        class_code.alias("encounter_class_code"),
        fhir.text(_res(), "$.class.system").alias("encounter_class_system"),
        _cc("$.type[0]", "code").alias("type_code"),
        _cc("$.type[0]", "display").alias("type_display"),
        _cc("$.type[0]", "system").alias("type_system"),
        fhir.sub_document(_res(), "$.type[0].coding").alias("type_codings_json"),
        start.alias("encounter_start"),
        end.alias("encounter_end"),
        fhir.written_date(start_text).alias("encounter_start_date"),
        minutes_between(start, end).alias("encounter_duration_minutes"),
        _cc("$.reasonCode[0]", "code").alias("reason_code"),
        _cc("$.reasonCode[0]", "display").alias("reason_display"),
        _cc("$.reasonCode[0]", "system").alias("reason_system"),
        fhir.greatest_of(participants, is_pprf, lambda p: fhir.bar_ref(p, "$.individual")).alias(
            "practitioner_npi"
        ),
        fhir.greatest_of(participants, is_pprf, lambda p: fhir.text(p, "$.individual.display")).alias(
            "practitioner_display"
        ),
        fhir.bar_ref(_res(), "$.serviceProvider").alias("service_provider_id"),
        fhir.text(_res(), "$.serviceProvider.display").alias("service_provider_display"),
        fhir.text(_res(), "$.location[0].location.display").alias("location_display"),
        _cc("$.hospitalization.dischargeDisposition", "code").alias("discharge_disposition_code"),
        _cc("$.hospitalization.dischargeDisposition", "display").alias("discharge_disposition_display"),
        fhir.text(_res(), "$.diagnosis[0].condition.reference").alias("primary_diagnosis_reference"),
        _cc("$.diagnosis[0].use", "code").alias("primary_diagnosis_use_code"),
        F.coalesce(class_code == "EMER", F.lit(False)).alias("is_ed_encounter"),
        F.coalesce(class_code == "IMP", F.lit(False)).alias("is_inpatient_encounter"),
        fhir.sub_document(_res(), "$.type").alias("types_json"),
        fhir.sub_document(_res(), "$.reasonCode").alias("reason_codes_json"),
        fhir.sub_document(_res(), "$.participant").alias("participants_json"),
        fhir.sub_document(_res(), "$.location").alias("locations_json"),
        fhir.sub_document(_res(), "$.diagnosis").alias("diagnoses_json"),
        *_lineage(carry),
    )
    return out.distinct() if compat else out


def _choice_instant(prefix: str) -> Column:
    """``<prefix>DateTime``, else ``<prefix>Period.start``, as an instant."""
    return F.coalesce(
        fhir.text(_res(), f"$.{prefix}DateTime"), fhir.text(_res(), f"$.{prefix}Period.start")
    ).try_cast("timestamp")


def stg_condition(entries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Conditions, one row per entry, with statuses, onset, abatement and the active flag."""
    conds = resources_of(entries, "Condition")
    clinical = _cc("$.clinicalStatus", "code")
    verification = _cc("$.verificationStatus", "code")
    active = F.coalesce(
        (verification == "confirmed") & clinical.isin(ACTIVE_CLINICAL_STATUSES), F.lit(False)
    )
    return conds.select(
        fhir.text(_res(), "$.id").alias("condition_id"),
        fhir.uuid_ref(_res(), "$.subject").alias("patient_id"),
        clinical.alias("clinical_status"),
        verification.alias("verification_status"),
        _cc("$.code", "code").alias("condition_code"),
        _cc("$.code", "display").alias("condition_display"),
        _cc("$.code", "system").alias("condition_code_system"),
        fhir.text(_res(), "$.code.text").alias("condition_text"),
        fhir.sub_document(_res(), "$.code.coding").alias("condition_codings_json"),
        _choice_instant("onset").alias("onset_datetime"),
        _choice_instant("abatement").alias("abatement_datetime"),
        fhir.instant(_res(), "$.recordedDate").alias("recorded_date"),
        _cc("$.category[0]", "code").alias("category_code"),
        _cc("$.category[0]", "display").alias("category_display"),
        fhir.uuid_ref(_res(), "$.encounter").alias("encounter_id"),
        active.alias("is_active_confirmed"),
        fhir.sub_document(_res(), "$.code.coding").alias("codings_json"),
        fhir.sub_document(_res(), "$.category").alias("categories_json"),
        *_lineage(carry),
    )


def stg_observation(entries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Observations, one row per entry: numeric, coded and text results and ranges."""
    obs = resources_of(entries, "Observation")
    effective_text = F.coalesce(
        fhir.text(_res(), "$.effectiveDateTime"), fhir.text(_res(), "$.effectivePeriod.start")
    )
    code = _cc("$.code", "code")
    return obs.select(
        fhir.text(_res(), "$.id").alias("observation_id"),
        fhir.uuid_ref(_res(), "$.subject").alias("patient_id"),
        fhir.uuid_ref(_res(), "$.encounter").alias("encounter_id"),
        fhir.text(_res(), "$.status").alias("status"),
        code.alias("observation_code"),
        _cc("$.code", "display").alias("observation_display"),
        _cc("$.code", "system").alias("observation_code_system"),
        fhir.text(_res(), "$.code.text").alias("observation_text"),
        fhir.sub_document(_res(), "$.code.coding").alias("observation_codings_json"),
        _cc("$.category[0]", "code").alias("category_code"),
        _cc("$.category[0]", "display").alias("category_display"),
        effective_text.try_cast("timestamp").alias("effective_datetime"),
        fhir.written_date(effective_text).alias("effective_date"),
        fhir.instant(_res(), "$.issued").alias("issued_datetime"),
        fhir.number(_res(), "$.valueQuantity.value").alias("value_quantity"),
        fhir.text(_res(), "$.valueQuantity.unit").alias("value_unit"),
        fhir.text(_res(), "$.valueQuantity.system").alias("value_unit_system"),
        fhir.text(_res(), "$.valueQuantity.code").alias("value_unit_code"),
        _cc("$.valueCodeableConcept", "code").alias("value_concept_code"),
        _cc("$.valueCodeableConcept", "display").alias("value_concept_display"),
        _cc("$.valueCodeableConcept", "system").alias("value_concept_system"),
        fhir.text(_res(), "$.valueString").alias("value_string"),
        _cc("$.dataAbsentReason", "code").alias("data_absent_reason_code"),
        _cc("$.dataAbsentReason", "display").alias("data_absent_reason_display"),
        _cc("$.interpretation[0]", "code").alias("interpretation_code"),
        _cc("$.interpretation[0]", "display").alias("interpretation_display"),
        fhir.number(_res(), "$.referenceRange[0].low.value").alias("reference_range_low"),
        fhir.number(_res(), "$.referenceRange[0].high.value").alias("reference_range_high"),
        F.coalesce(code.isin(HBA1C_LOINC_CODES), F.lit(False)).alias("is_hba1c"),
        *_lineage(carry),
    )


def stg_observation_component(entries: DataFrame) -> DataFrame:
    """Parts of observations such as blood pressure panels: one row per component, whatever the status."""
    effective_text = F.coalesce(
        fhir.text(_res(), "$.effectiveDateTime"), fhir.text(_res(), "$.effectivePeriod.start")
    )
    parts = resources_of(entries, "Observation").select(
        fhir.text(_res(), "$.id").alias("observation_id"),
        fhir.uuid_ref(_res(), "$.subject").alias("patient_id"),
        fhir.uuid_ref(_res(), "$.encounter").alias("encounter_id"),
        fhir.text(_res(), "$.status").alias("status"),
        _cc("$.code", "code").alias("observation_code"),
        effective_text.try_cast("timestamp").alias("effective_datetime"),
        fhir.written_date(effective_text).alias("effective_date"),
        F.posexplode(fhir.items(_res(), "$.component")).alias("component_index", "component"),
        *_lineage(),
    )
    part = F.col("component")
    return parts.select(
        "observation_id", "patient_id", "encounter_id", "status", "observation_code", "effective_datetime", "effective_date",
        F.col("component_index").cast("bigint").alias("component_index"),
        fhir.coding(part, "$.code", "code").alias("component_code"),
        fhir.coding(part, "$.code", "display").alias("component_display"),
        fhir.coding(part, "$.code", "system").alias("component_code_system"),
        fhir.number(part, "$.valueQuantity.value").alias("value_quantity"),
        fhir.text(part, "$.valueQuantity.unit").alias("value_unit"),
        fhir.coding(part, "$.valueCodeableConcept", "code").alias("value_concept_code"),
        fhir.text(part, "$.valueString").alias("value_string"),
        fhir.coding(part, "$.dataAbsentReason", "code").alias("data_absent_reason_code"),
        "source_filename", "loaded_at",
    )


def stg_medication_request(entries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Medication requests, one row per entry, with first dosage and dispense details."""
    meds = resources_of(entries, "MedicationRequest")
    dose = "$.dosageInstruction[0]"
    return meds.select(
        fhir.text(_res(), "$.id").alias("medication_request_id"),
        fhir.uuid_ref(_res(), "$.subject").alias("patient_id"),
        fhir.uuid_ref(_res(), "$.encounter").alias("encounter_id"),
        fhir.text(_res(), "$.status").alias("status"),
        fhir.text(_res(), "$.intent").alias("intent"),
        _cc("$.medicationCodeableConcept", "code").alias("medication_code"),
        _cc("$.medicationCodeableConcept", "display").alias("medication_display"),
        _cc("$.medicationCodeableConcept", "system").alias("medication_code_system"),
        fhir.text(_res(), "$.medicationCodeableConcept.text").alias("medication_text"),
        fhir.sub_document(_res(), "$.medicationCodeableConcept.coding").alias("medication_codings_json"),
        fhir.instant(_res(), "$.authoredOn").alias("authored_on"),
        fhir.bar_ref(_res(), "$.requester").alias("requester_npi"),
        fhir.text(_res(), "$.requester.display").alias("requester_display"),
        fhir.text(_res(), f"{dose}.text").alias("dosage_text"),
        fhir.whole_number(_res(), f"{dose}.timing.repeat.frequency").alias("dosage_frequency"),
        fhir.number(_res(), f"{dose}.timing.repeat.period").alias("dosage_period"),
        fhir.text(_res(), f"{dose}.timing.repeat.periodUnit").alias("dosage_period_unit"),
        fhir.number(_res(), f"{dose}.doseAndRate[0].doseQuantity.value").alias("dose_quantity_value"),
        fhir.text(_res(), f"{dose}.doseAndRate[0].doseQuantity.unit").alias("dose_quantity_unit"),
        fhir.whole_number(_res(), "$.dispenseRequest.numberOfRepeatsAllowed").alias("refills_allowed"),
        fhir.number(_res(), "$.dispenseRequest.quantity.value").alias("dispense_quantity"),
        fhir.text(_res(), "$.dispenseRequest.quantity.unit").alias("dispense_quantity_unit"),
        fhir.instant(_res(), "$.dispenseRequest.validityPeriod.start").alias("validity_start"),
        fhir.instant(_res(), "$.dispenseRequest.validityPeriod.end").alias("validity_end"),
        _cc("$.reasonCode[0]", "code").alias("reason_code"),
        _cc("$.reasonCode[0]", "display").alias("reason_display"),
        _cc("$.reasonCode[0]", "system").alias("reason_system"),
        fhir.sub_document(_res(), "$.dosageInstruction").alias("dosage_instructions_json"),
        fhir.sub_document(_res(), "$.reasonCode").alias("reason_codes_json"),
        *_lineage(carry),
    )


def stg_procedure(entries: DataFrame) -> DataFrame:
    """Procedures, one row per entry, with the first coding and the time performed."""
    return resources_of(entries, "Procedure").select(
        fhir.text(_res(), "$.id").alias("procedure_id"),
        fhir.uuid_ref(_res(), "$.subject").alias("patient_id"),
        fhir.uuid_ref(_res(), "$.encounter").alias("encounter_id"),
        fhir.text(_res(), "$.status").alias("status"),
        _cc("$.code", "code").alias("procedure_code"),
        _cc("$.code", "display").alias("procedure_display"),
        _cc("$.code", "system").alias("procedure_code_system"),
        _choice_instant("performed").alias("performed_start"),
        fhir.instant(_res(), "$.performedPeriod.end").alias("performed_end"),
        *_lineage(),
    )


def patient_identifiers(entries: DataFrame, type_code: str = "MR") -> DataFrame:
    """Each patient's distinct identifier values of one type, with the greatest system."""
    pats = resources_of(entries, "Patient")
    chosen = F.filter(
        fhir.items(_res(), "$.identifier"),
        lambda x: (fhir.text(x, "$.type.coding[0].code") == type_code)
        & fhir.text(x, "$.value").isNotNull(),
    )
    ids = pats.select(
        fhir.text(_res(), "$.id").alias("patient_id"),
        F.explode(
            F.transform(
                chosen,
                lambda x: F.struct(
                    fhir.text(x, "$.value").alias("value"), fhir.text(x, "$.system").alias("system")
                ),
            )
        ).alias("ident"),
    )
    return ids.groupBy("patient_id", F.col("ident.value").alias("identifier_value")).agg(
        F.max("ident.system").alias("identifier_system")
    )


STAGING_MODELS = {
    "stg_patient": stg_patient,
    "stg_encounter": stg_encounter,
    "stg_condition": stg_condition,
    "stg_observation": stg_observation,
    "stg_medication_request": stg_medication_request,
}
