"""Dimensions of what is delivered again over the loads: facilities, practitioners, patients over time.

Facility and practitioner bundles are flagged as superseded as a whole, though
a later load may deliver only some of their resources again.  These models
therefore judge each resource by itself and ignore that flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import fhir
from carepulse.operators.joins import dedupe_copies, latest_per_key
from carepulse.plans.bundles import explode_entries, resources_of
from carepulse.plans.staging import contact, first_address, patient_attributes


def _latest_resources(raw: DataFrame, key: str, resource_type: str, id_column: str, fields: dict[str, Column]) -> DataFrame:
    """``fields`` of the latest delivery of each resource id.

    Latest is by load time, then by raw row id, then by place in the document.
    """
    entries = explode_entries(raw.withColumnRenamed(key, "raw_bundle_id"))
    found = resources_of(entries, resource_type).where(F.col("resource_id").isNotNull())
    rows = found.select(
        F.col("resource_id").alias(id_column), "loaded_at", "raw_bundle_id", "entry_index",
        *[column.alias(name) for name, column in fields.items()],
    )
    latest = latest_per_key(rows, [id_column], ["loaded_at", "raw_bundle_id", "entry_index"], list(fields))
    return latest.select(id_column, *fields, "loaded_at")


def dim_facility(raw_organizations: DataFrame) -> DataFrame:
    """The latest delivered version of every organization; encounters refer to ``service_provider_id``."""
    res = F.col("resource")
    fields = {
        "service_provider_id": fhir.text(res, "$.identifier[0].value"),
        "name": fhir.text(res, "$.name"),
        "type_code": fhir.coding(res, "$.type[0]", "code"),
        "is_active": fhir.flag(res, "$.active"),
        "phone": contact(res, "phone"),
        **first_address(res),
    }
    return _latest_resources(raw_organizations, "raw_organization_id", "Organization", "organization_id", fields)


def dim_practitioner(raw_practitioners: DataFrame) -> DataFrame:
    """The latest delivered version of every practitioner; encounters refer to ``practitioner_npi``."""
    res = F.col("resource")
    fields = {
        "practitioner_npi": fhir.text(res, "$.identifier[0].value"),
        "first_name": fhir.text(res, "$.name[0].given[0]"),
        "last_name": fhir.text(res, "$.name[0].family"),
        "name_prefix": fhir.text(res, "$.name[0].prefix[0]"),
        "gender": fhir.text(res, "$.gender"),
        "email": contact(res, "email"),
        "qualification_code": fhir.coding(res, "$.qualification[0].code", "code"),
        "is_active": fhir.flag(res, "$.active"),
    }
    return _latest_resources(raw_practitioners, "raw_practitioner_id", "Practitioner", "practitioner_id", fields)


def dim_patient_history(raw_bundles: DataFrame) -> DataFrame:
    """Every version of a patient's demographics and contact data, with its validity.

    Superseded bundles count: they hold the earlier states.  A patient has one
    state per load time; neighbouring equal states form one version, and a
    return to earlier values is a new version.  The windows see one row per
    patient and load time, however long the patient's record is.
    """
    fields = patient_attributes()
    found = resources_of(explode_entries(dedupe_copies(raw_bundles, "raw_bundle_id")), "Patient")
    rows = found.where(F.col("resource_id").isNotNull()).select(
        F.col("resource_id").alias("patient_id"), F.col("loaded_at").alias("valid_from"),
        "raw_bundle_id", "entry_index", *fields.values(),
    )
    states = latest_per_key(rows, ["patient_id", "valid_from"], ["raw_bundle_id", "entry_index"], list(fields))
    in_time = Window.partitionBy("patient_id").orderBy("valid_from")
    state = F.struct(*fields)
    versions = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).where(~F.col("_same"))
    valid_to = F.lead("valid_from").over(in_time)
    return versions.select(
        "patient_id", "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), *fields
    ).select(
        "patient_id", "valid_from", "valid_to", "is_current", "first_name", "last_name", "birth_date", "gender",
        "marital_status_code", "is_deceased", "address_line_1", "city", "state", "postal_code", "country", "phone",
    )
