"""Runnable jobs: one function per published query, each taking ``(spark, folder)``.

``folder`` holds the warehouse tables as Parquet datasets named after them
(``raw_bundles.parquet``, ``value_sets.parquet`` and so on).  Jobs that write
side tables (entries, flags, marts, raw loads) put them in a fresh folder
under ``spark.checkpoint.dir``.  Every job returns a DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import checks
from carepulse.operators.supersede import load_times, supersession_flags
from carepulse.plans import (
    bundles, cms111, cms122, cms165, diagnostics, directory, migration, quality, readmissions, refresh, research, staging, trend,
)
from carepulse.plans.cms122 import ALL_TIME, PERIOD_END, PERIOD_START
from carepulse.plans.incremental import StagingTables
from carepulse.sources import ingest, terminology
from carepulse.sources import landing as lf
from carepulse.sources import manifest as mf
from carepulse.sources.ingest import LoadContext, run_feed, stores_under
from carepulse.sources.tables import raw_schema, read_raw, read_table, saved, table_path, workspace
from carepulse.streaming import alerts, ingest_stream
from carepulse.warehouse import Warehouse


# Resource types that the staging models read, and those behind one measure or model.
MODELLED = ("Patient", "Encounter", "Condition", "Observation", "MedicationRequest")
PATIENTS = ("Patient", "Condition")
CMS122 = (*PATIENTS, "Encounter", "Observation")
CMS111 = ("Encounter",)


def _wh(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END,
    types: tuple[str, ...] | None = MODELLED,
) -> Warehouse:
    """The model graph; it stores only entries of ``types`` (None: all)."""
    return Warehouse(spark, folder, period_start, period_end, entry_types=types)


# bundles and supersession
def supersede_patient_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Persisted supersession flags of patient bundles."""
    return _wh(spark, folder).flags


def current_patient_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Raw patient bundles the staging models read: one copy per row id, none superseded."""
    return _wh(spark, folder).current


def bundle_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of current bundles, stored by resource type, shown with JSON text."""
    return bundles.entries_view(_wh(spark, folder, types=None).entries)


def resource_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Resources per FHIR type across current bundles: entries, distinct ids, bundles."""
    return bundles.resource_type_census(_wh(spark, folder, types=None).entries)


def duplicate_resources_report(spark: SparkSession, folder: str) -> DataFrame:
    """Resources found in more than one entry, telling identical copies from conflicting versions."""
    return bundles.duplicate_resources(_wh(spark, folder, types=None).entries)


def reloaded_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients delivered in two or more raw bundles, with their load span and current copies."""
    wh = _wh(spark, folder)
    return bundles.reloaded_patients(wh.raw, wh.flags)


def empty_bundle_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bundles whose entry array is missing, not an array or empty; passes when empty."""
    return bundles.empty_bundle_check(read_raw(spark, folder, "raw_bundles"))


# staging
def stg_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Patients flattened to one typed row per patient resource and medical record number."""
    return _wh(spark, folder, types=("Patient",)).stg_patient


def stg_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Finished encounters with participants, flattened with class, times, duration and performer."""
    return _wh(spark, folder, types=("Encounter",)).stg_encounter


def stg_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions flattened with code, statuses, onset, abatement and the active-confirmed flag."""
    return _wh(spark, folder, types=("Condition",)).stg_condition


def stg_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Observations flattened with numeric, coded and text results, ranges and the HbA1c flag."""
    return _wh(spark, folder, types=("Observation",)).stg_observation


def stg_medication_request(spark: SparkSession, folder: str) -> DataFrame:
    """Medication requests flattened with medication, requester, first dosage and dispense details."""
    return _wh(spark, folder, types=("MedicationRequest",)).stg_medication_request


def stg_observation_component(spark: SparkSession, folder: str) -> DataFrame:
    """Components of multi-part observations, such as blood pressure panels, one typed row each."""
    return _wh(spark, folder, types=("Observation",)).stg_observation_component


def patient_identifiers(spark: SparkSession, folder: str, type_code: str = "MR") -> DataFrame:
    """Each patient's distinct medical record numbers with their identifier system."""
    return staging.patient_identifiers(_wh(spark, folder, types=("Patient",)).entries, type_code)


# terminology and marts
def value_set_codes(
    spark: SparkSession, folder: str, value_set_oid: str = terminology.DIABETES_OID
) -> DataFrame:
    """FHIR system URIs and codes of one value set (by default Diabetes, used by the dimension)."""
    return terminology.value_set_codes(
        read_table(spark, folder, "value_sets"), read_table(spark, folder, "code_systems"), value_set_oid
    )


def diabetes_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Active, confirmed conditions coded in the Diabetes value set: the evidence for is_diabetic."""
    return _wh(spark, folder, types=("Condition",)).diabetes_conditions


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Patient dimension (staged patients plus is_diabetic), fully rebuilt and read back."""
    return _rebuilt(_wh(spark, folder, types=PATIENTS), "dim_patient")


def fact_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter fact with patient context and age at encounter, fully rebuilt and read back."""
    return _rebuilt(_wh(spark, folder, types=(*PATIENTS, "Encounter")), "fact_encounter")


def fact_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Condition fact with patient context, fully rebuilt and read back."""
    return _rebuilt(_wh(spark, folder, types=PATIENTS), "fact_condition")


def fact_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Observation fact with patient context, fully rebuilt and read back."""
    return _rebuilt(_wh(spark, folder, types=(*PATIENTS, "Observation")), "fact_observation")


def fact_medication_request(spark: SparkSession, folder: str) -> DataFrame:
    """Medication request fact with patient context, fully rebuilt and read back."""
    return _rebuilt(_wh(spark, folder, types=(*PATIENTS, "MedicationRequest")), "fact_medication_request")


def fact_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure fact with patient context, fully rebuilt and read back."""
    return _rebuilt(_wh(spark, folder, types=(*PATIENTS, "Procedure")), "fact_procedure")


def deidentified_observations(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Observations for research under pseudonyms, with dates moved per patient, stored as a table.

    Extracts with the same ``secret`` can be joined; without one a run draws its
    own and forgets it, so that its pseudonyms can never be traced back.
    """
    wh = _wh(spark, folder, types=(*PATIENTS, "Observation"))
    extract = research.deidentified_observations(wh.fact_observation, secret or secrets.token_hex(32))
    return saved(extract, f"{wh.scratch}/deidentified_observations")


def dim_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Facility dimension: the latest delivered version of every organization, fully rebuilt."""
    facilities = directory.dim_facility(read_raw(spark, folder, "raw_organizations"))
    return saved(facilities, f"{workspace(spark, 'dim-facility')}/dim_facility")


def dim_practitioner(spark: SparkSession, folder: str) -> DataFrame:
    """Practitioner dimension: the latest delivered version of every practitioner, fully rebuilt."""
    practitioners = directory.dim_practitioner(read_raw(spark, folder, "raw_practitioners"))
    return saved(practitioners, f"{workspace(spark, 'dim-practitioner')}/dim_practitioner")


def dim_patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a patient's demographics and contact data over the loads, with its validity."""
    history = directory.dim_patient_history(read_raw(spark, folder))
    return saved(history, f"{workspace(spark, 'patient-history')}/dim_patient_history")


def incremental_staging_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest load to stored staging tables; rows kept, removed and added per model."""
    raw = read_raw(spark, folder)
    latest = load_times(raw).agg(F.max(F.struct("load_time", "load_id"))["load_id"]).first()[0]
    tables = StagingTables(spark, workspace(spark, "staging-tables"))
    is_latest = F.col("load_id").eqNullSafe(F.lit(latest))
    tables.apply("earlier loads", raw.where(~is_latest))
    return tables.refresh(f"load {latest}", raw.where(is_latest))


def _rebuilt(wh: Warehouse, table: str) -> DataFrame:
    """Fully rebuild one mart table and return what was written."""
    wh.keep(table)
    return getattr(wh, table)


# CMS122
def cms122_denominator(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """CMS122 eligible population: living diabetics aged 18 to 75 with a qualifying 2024 encounter."""
    return _wh(spark, folder, period_start, period_end, CMS122).cms122_denominator


def cms122_hba1c_candidates(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Final HbA1c results in the value set dated in 2024: the inputs to classification."""
    return _wh(spark, folder, period_start, period_end, CMS122).cms122_candidates


def cms122_measure(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """CMS122 measure table: each denominator patient classified by the latest HbA1c result."""
    return _rebuilt(_wh(spark, folder, period_start, period_end, CMS122), "cms122_measure")


def care_gap_list(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Living diabetic patients without an HbA1c value in the period, with contact data and latest facility."""
    wh = _wh(spark, folder, period_start, period_end, CMS122)
    wh.keep("dim_patient", ["patient_id", "loaded_at", "last_name", "first_name", "phone", "is_diabetic", "is_deceased", "birth_date", "gender", "race", "ethnicity"])
    wh.__dict__["patient_context"] = wh.dim_patient
    return cms122.care_gap_list(wh.dim_patient, wh.cms122_candidates, wh.encounters)


# CMS165 and readmissions
def cms165_measure(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END,
    systolic_code: str = cms165.SYSTOLIC_CODE, diastolic_code: str = cms165.DIASTOLIC_CODE,
) -> DataFrame:
    """CMS165 measure table: patients with hypertension and whether their latest blood pressure is below 140/90."""
    wh = _wh(spark, folder, period_start, period_end, CMS122)
    measure = cms165.cms165_measure(
        wh.stg_patient, wh.stg_condition, wh.codes(terminology.HYPERTENSION_OID), wh.stg_encounter, wh.stg_observation_component,
        period_start, period_end, systolic_code, diastolic_code, size_checked=True,
    )
    return saved(measure, f"{wh.scratch}/cms165_measure")


def readmissions_30_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital stays, transfers merged, and whether the patient came back within 30 days."""
    return readmissions.readmissions(_wh(spark, folder, types=("Encounter",)).stg_encounter)


# CMS111
def cms111_ed_visits(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """2024 ED visits lasting more than 0 minutes, by ED value set or emergency class."""
    return _wh(spark, folder, period_start, period_end, CMS111).cms111_ed_visits


def ed_admission_pairs(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Every inpatient stay starting within 24 hours after each ED departure, with the gap."""
    return _wh(spark, folder, period_start, period_end, CMS111).ed_admission_pairs


def cms111_measure(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """CMS111 measure table: admitted ED visits with overall and per-facility median ED time."""
    return _rebuilt(_wh(spark, folder, period_start, period_end, CMS111), "cms111_measure")


def cms111_facility_medians(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Admitted ED visits and exact median ED time per facility."""
    return cms111.cms111_facility_medians(_wh(spark, folder, period_start, period_end, CMS111).cms111_measure)


def ed_visit_daily_volume(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """ED visits and admitted share per facility and day."""
    wh = _wh(spark, folder, period_start, period_end, CMS111)
    return cms111.ed_visit_daily_volume(wh.ed_encounters, wh.encounters)


def measure_yearly_trend(spark: SparkSession, folder: str, years: list[int] | None = None) -> DataFrame:
    """Both quality measures for every calendar year on record, or for ``years``."""
    wh = _wh(spark, folder, *ALL_TIME, CMS122)
    return trend.measure_yearly_trend(wh.patient_context, wh.encounters, wh.cms122_candidates, wh.ed_encounters, years)


# CMS122 diagnostics
def _measure_snapshot(spark: SparkSession, folder: str, period_start, period_end) -> Warehouse:
    """The measure and what its diagnostics read, written once, so that all of them see the same rows."""
    wh = _wh(spark, folder, period_start, period_end, CMS122)
    wh.keep("stg_encounter", ["patient_id", "status", "encounter_class_code", "encounter_start_date", "service_provider_id", "service_provider_display"])
    wh.keep("cms122_candidates")
    wh.keep("cms122_measure")
    return wh


def cms122_measure_by_facility(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """CMS122 rate per facility of the qualifying encounters, to find sites driving poor control."""
    wh = _measure_snapshot(spark, folder, period_start, period_end)
    return cms122.cms122_measure_by_facility(wh.cms122_measure, wh.encounters, wh.start, wh.end)


def cms122_cohort_funnel(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """How the CMS122 population narrows from all patients to the final denominator."""
    wh = _measure_snapshot(spark, folder, period_start, period_end)
    return diagnostics.cohort_funnel(wh.patient_context, wh.encounters, wh.cms122_measure, wh.start, wh.end)


def cms122_numerator_breakdown(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """CMS122 patients per numerator reason with one-decimal shares, largest first."""
    return diagnostics.numerator_breakdown(_wh(spark, folder, period_start, period_end, CMS122).cms122_measure)


def cms122_hba1c_distribution(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Count, mean, median, range and share above 9.0 of tested patients' latest HbA1c."""
    return diagnostics.hba1c_distribution(_wh(spark, folder, period_start, period_end, CMS122).cms122_measure)


def cms122_hba1c_histogram(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END,
    lo: float = diagnostics.HISTOGRAM_LO, hi: float = diagnostics.HISTOGRAM_HI, width: float = diagnostics.HISTOGRAM_WIDTH,
) -> DataFrame:
    """Density histogram of tested patients' latest HbA1c: by default 55 bins of 0.25 from 2.0."""
    measure = _wh(spark, folder, period_start, period_end, CMS122).cms122_measure
    return diagnostics.hba1c_histogram(spark, measure, lo, hi, width)


def cms122_rate(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Headline CMS122 counts and poor-control rate."""
    return diagnostics.measure_rate(_wh(spark, folder, period_start, period_end, CMS122).cms122_measure)


def cms122_scenario_rates(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END,
    scenarios: list[tuple[str, float]] = diagnostics.DEFAULT_SCENARIOS, benchmark_rate: float = diagnostics.BENCHMARK_RATE,
) -> DataFrame:
    """Actual CMS122 rate beside a benchmark and rates implied by given poor-control shares."""
    measure = _wh(spark, folder, period_start, period_end, CMS122).cms122_measure
    return diagnostics.scenario_rates(spark, diagnostics.measure_rate(measure), scenarios, benchmark_rate)


def cms122_denominator_audit(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Independent recount of the CMS122 denominator against the measure table."""
    wh = _measure_snapshot(spark, folder, period_start, period_end)
    return diagnostics.denominator_audit(wh.patient_context, wh.encounters, wh.cms122_measure, wh.start, wh.end)


def cms122_numerator_audit(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """CMS122 patients whose classification contradicts their HbA1c results (none when correct)."""
    wh = _measure_snapshot(spark, folder, period_start, period_end)
    return diagnostics.numerator_audit(wh.cms122_measure, wh.cms122_candidates)


def cms122_diagnostics_report(
    spark: SparkSession, folder: str, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Every CMS122 diagnostic as labelled numbers, from one snapshot of the marts."""
    wh = _measure_snapshot(spark, folder, period_start, period_end)
    measure = wh.cms122_measure
    return diagnostics.diagnostics_report(
        diagnostics.cohort_funnel(wh.patient_context, wh.encounters, measure, wh.start, wh.end),
        diagnostics.numerator_breakdown(measure),
        diagnostics.hba1c_distribution(measure),
        diagnostics.measure_rate(measure),
        diagnostics.denominator_audit(wh.patient_context, wh.encounters, measure, wh.start, wh.end),
        diagnostics.numerator_audit(measure, wh.cms122_candidates),
    )


# data quality
def _staging_models(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: getattr(wh, name) for name in staging.STAGING_MODELS}


def _tested_models(wh: Warehouse) -> dict[str, DataFrame]:
    """The staging models with their tested columns only, stored once since each test reads them again."""
    suite = quality.staging_suite()
    tests = {t.model: t for t in suite}
    for name, columns in quality.tested_columns(suite).items():
        wh.keep(name, columns, tests[name])
    return _staging_models(wh)


def value_set_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Value-set names with several OIDs and OIDs with several names."""
    return quality.value_set_one_to_one(read_table(spark, folder, "value_sets"))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key values repeated within a staging model, and whether the repeats are identical."""
    return quality.duplicate_key_report(_staging_models(_wh(spark, folder)))


def not_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every declared not-null staging column, with severity."""
    return quality.not_null_report(_tested_models(_wh(spark, folder)))


def accepted_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the accepted code lists of the staging models, with counts."""
    return quality.accepted_values_report(_tested_models(_wh(spark, folder)))


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical rows whose patient reference matches no staged patient."""
    return quality.orphan_reference_report(_tested_models(_wh(spark, folder)))


def staging_schema_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The thirty declared staging tests, one result row each."""
    wh = _wh(spark, folder)
    return quality.staging_schema_tests(_tested_models(wh), wh.counted)


def mart_schema_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The forty declared tests of the dimension, facts and measures, on a fresh snapshot."""
    wh = _wh(spark, folder)
    snap = wh.snapshot(f"{wh.scratch}/marts", sub_documents=False, suite=quality.mart_suite())
    return quality.mart_schema_tests({name: getattr(snap, name) for name in Warehouse.MART_TABLES}, snap.counted)


def implausible_hba1c_check(
    spark: SparkSession,
    folder: str,
    low: float = quality.HBA1C_PLAUSIBLE_LOW,
    high: float = quality.HBA1C_PLAUSIBLE_HIGH,
) -> DataFrame:
    """HbA1c results outside 3.0 to 20.0; passes when empty."""
    return quality.implausible_hba1c_check(_wh(spark, folder, types=("Observation",)).stg_observation, low, high)


def raw_checkpoint(
    spark: SparkSession, folder: str, min_rows: int = quality.RAW_MIN_ROWS, max_rows: int = quality.RAW_MAX_ROWS,
    load_id: str | None = None,
) -> DataFrame:
    """Raw gate results, of all rows or one load; :func:`carepulse.operators.checks.gate` turns them into a stop."""
    return quality.raw_checkpoint(read_raw(spark, folder, "raw_bundles"), min_rows, max_rows, load_id)


def load_checkpoint(
    spark: SparkSession, folder: str, min_rows: int = quality.RAW_MIN_ROWS, max_rows: int = quality.RAW_MAX_ROWS
) -> DataFrame:
    """The raw checks for every load by its own rows; :func:`carepulse.plans.quality.gate_latest_load` stops a run."""
    return quality.load_checkpoint(read_raw(spark, folder, "raw_bundles"), min_rows, max_rows)


def migration_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and keys of every model beside those of the warehouse it replaces."""
    legacy = Warehouse(spark, folder, entry_types=MODELLED, compat=True)
    return migration.migration_reconciliation(_wh(spark, folder), legacy)


def staging_clinical_checkpoint(
    spark: SparkSession, folder: str, min_rows: int = quality.OBS_MIN_ROWS, max_rows: int = quality.OBS_MAX_ROWS
) -> DataFrame:
    """Staged-observation gate results: HbA1c range, patient id, row count."""
    return quality.staging_clinical_checkpoint(_wh(spark, folder, types=("Observation",)).stg_observation, min_rows, max_rows)


def check_suite_summary(spark: SparkSession, folder: str, suite: str = "raw") -> DataFrame:
    """Pass/fail summary of one suite: 'raw', 'staging_clinical', 'staging_schema' or 'mart_schema'."""
    runners = {
        "raw": raw_checkpoint,
        "staging_clinical": staging_clinical_checkpoint,
        "staging_schema": staging_schema_tests,
        "mart_schema": mart_schema_tests,
    }
    return checks.suite_summary(runners[suite](spark, folder), suite)


# landing, ingestion and manifest
def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def _earlier_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {feed: read_raw(spark, folder, table) for feed, (table, _) in lf.RAW_TABLES.items()}


DEFAULT_ROLE = "LOADER_ROLE"


def _context(
    spark: SparkSession,
    load_id: str | None = None,
    load_time: dt.datetime | None = None,
    user: str | None = None,
    role: str = DEFAULT_ROLE,
) -> LoadContext:
    """Who loads, when and under which id; give a ``load_id`` to retry or trace one load."""
    return LoadContext(
        load_id or f"load-{uuid.uuid4()}", load_time or mf.now(), user or spark.sparkContext.sparkUser(), role
    )


def route_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON landing file with the feed its name routes it to."""
    return lf.route_files(_landing(spark, folder))


def stage_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per feed in the landing folder, loaded or not."""
    return lf.stage_metadata(spark, _landing(spark, folder))


def new_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files that no earlier load of their feed has loaded."""
    return lf.new_files(lf.route_files(_landing(spark, folder)), _earlier_raw(spark, folder))


def _classified_new(spark: SparkSession, folder: str) -> DataFrame:
    routed = lf.route_files(_landing(spark, folder), with_content=True)
    return lf.classify(lf.new_files(routed, _earlier_raw(spark, folder)))


def quarantine_unparsable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected new files, written to a quarantine table and read back."""
    path = f"{workspace(spark, 'quarantine')}/quarantine"
    lf.quarantine_rows(_classified_new(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_file_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: loaded, rejected with a reason, or already loaded."""
    routed = lf.route_files(_landing(spark, folder))
    new = lf.new_files(routed, _earlier_raw(spark, folder))
    rejected = lf.quarantine_rows(_classified_new(spark, folder))
    return lf.file_results(routed, new, rejected)


def manifest_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every load on every stage from the append-only manifest."""
    return mf.current_state(read_table(spark, folder, "load_manifest"))


def failed_load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error payloads of manifest rows unpacked into type, message and time."""
    return mf.failed_load_errors(read_table(spark, folder, "load_manifest"))


def _ingest_one(spark: SparkSession, folder: str, feed: str, load: dict) -> DataFrame:
    ws = workspace(spark, f"ingest-{feed}")
    stores = stores_under(ws, _earlier_raw(spark, folder))
    ctx = _context(spark, **load)
    run_feed(spark, _landing(spark, folder), stores[feed], ctx, f"{ws}/load_manifest", f"{ws}/quarantine")
    return stores[feed].loaded_by(spark, ctx.load_id)


def ingest_patient_bundles(spark: SparkSession, folder: str, **load) -> DataFrame:
    """Load new patient files once; returns the raw rows this load appended.

    ``load`` may set ``load_id``, ``load_time``, ``user`` and ``role``.
    """
    return _ingest_one(spark, folder, "patient", load)


def ingest_organization_bundles(spark: SparkSession, folder: str, **load) -> DataFrame:
    """Load new facility files once; returns the raw rows this load appended.

    ``load`` may set ``load_id``, ``load_time``, ``user`` and ``role``.
    """
    return _ingest_one(spark, folder, "organization", load)


def ingest_practitioner_bundles(spark: SparkSession, folder: str, **load) -> DataFrame:
    """Load new practitioner files once; returns the raw rows this load appended.

    ``load`` may set ``load_id``, ``load_time``, ``user`` and ``role``.
    """
    return _ingest_one(spark, folder, "practitioner", load)


def run_ingestion(spark: SparkSession, folder: str, **load) -> DataFrame:
    """One run over all feeds; returns the manifest rows it wrote.

    ``load`` may set ``load_id``, ``load_time``, ``user`` and ``role``.
    """
    ws = workspace(spark, "ingestion")
    ctx = _context(spark, **load)
    ingest.run_ingestion(
        spark, _landing(spark, folder), stores_under(ws, _earlier_raw(spark, folder)), ctx,
        f"{ws}/load_manifest", f"{ws}/quarantine",
    )
    return mf.read_manifest(spark, f"{ws}/load_manifest").where(F.col("load_id") == ctx.load_id)


def stream_ingest_patient_bundles(spark: SparkSession, folder: str, **load) -> DataFrame:
    """The patient feed as a stream over the landing listing; returns the rows it loaded.

    ``load`` may set ``load_id``, ``load_time``, ``user`` and ``role``.
    """
    ws = workspace(spark, "stream-ingest")
    store = stores_under(ws, _earlier_raw(spark, folder))["patient"]
    files = ingest_stream.table_stream(spark, table_path(folder, "landing_files"))
    return ingest_stream.run_patient_stream(
        spark, files, store, _context(spark, **load), f"{ws}/load_manifest", f"{ws}/quarantine", f"{ws}/checkpoint"
    )


def _supersede(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    table, key = lf.RAW_TABLES[feed]
    path = f"{workspace(spark, 'supersede')}/{table}_supersession"
    flags = supersession_flags(read_raw(spark, folder, table), key, refresh.ENTITY_TYPES[feed])
    flags.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def supersede_organization_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return _supersede(spark, folder, "organization")


def supersede_practitioner_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return _supersede(spark, folder, "practitioner")


def load_terminology(spark: SparkSession, folder: str) -> DataFrame:
    """Store both terminology seeds as all-text tables; report their row counts."""
    paths = terminology.write_terminology(
        read_table(spark, folder, "value_sets"), read_table(spark, folder, "code_systems"),
        workspace(spark, "terminology"),
    )
    return terminology.table_counts({name: spark.read.parquet(p) for name, p in paths.items()})


def rebuild_marts(
    spark: SparkSession, folder: str, output: str | None = None, period_start=PERIOD_START, period_end=PERIOD_END
) -> DataFrame:
    """Register staging views and rebuild the seven marts in order below ``output``; returns their row counts."""
    wh = _wh(spark, folder, period_start, period_end)
    return refresh.rebuild_marts(spark, wh, output or f"{wh.scratch}/marts")


def orchestrated_refresh(spark: SparkSession, folder: str, load: dict | None = None, **options) -> DataFrame:
    """The scheduled run with both gates; returns each step's status.

    ``options`` are those of :func:`carepulse.plans.refresh.orchestrated_refresh`:
    the measurement period and the row bounds of both gates.  ``load`` may
    set ``load_id``, ``load_time``, ``user`` and ``role``.
    """
    ws = workspace(spark, "refresh")
    steps = refresh.orchestrated_refresh(
        spark, _landing(spark, folder), stores_under(ws, _earlier_raw(spark, folder)), _context(spark, **(load or {})),
        read_table(spark, folder, "value_sets"), read_table(spark, folder, "code_systems"), ws, **options,
    )
    return spark.createDataFrame(steps, "step string, status string")


def stale_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files older than the latest load that were never loaded or quarantined."""
    return lf.stale_files(_landing(spark, folder), _earlier_raw(spark, folder), read_table(spark, folder, "load_manifest"))


def stream_poor_control_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One notice per HbA1c result above 9.0, appended as patient bundles arrive on a stream."""
    ws = workspace(spark, "alerts")
    arriving = ingest_stream.table_stream(spark, table_path(folder, "raw_bundles"), raw_schema("raw_bundle_id"))
    codes = value_set_codes(spark, folder, terminology.HBA1C_LAB_TEST_OID)
    return alerts.run_poor_control_alerts(spark, arriving, codes, f"{ws}/notices", f"{ws}/progress")


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and stage: recorded rows_loaded against distinct raw rows present."""
    counts = None
    for feed, (table, key) in lf.RAW_TABLES.items():
        part = (
            read_table(spark, folder, table)
            .groupBy("load_id")
            .agg(F.count_distinct(key).alias("raw_rows"))
            .withColumn("stage_name", F.lit(lf.STAGE_NAMES[feed]))
        )
        counts = part if counts is None else counts.unionByName(part)
    return mf.reconcile(mf.current_state(read_table(spark, folder, "load_manifest")), counts)
