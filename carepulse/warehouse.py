"""A lazily built view of the clinical warehouse over one folder of tables.

``Warehouse`` wires the models together in dependency order: raw bundles →
supersession → current bundles → stored entries → staging → dimension and
facts → measures.  Nothing runs until a result is written or collected,
except that bundle entries are unnested once and stored partitioned by
resource type (the layout every staging model reads), so that several models
in one job never parse the same documents twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.checks import Failures, TableTests, write_checked
from carepulse.operators.joins import sized_broadcast
from carepulse.plans import bundles, cms111, cms122, marts, staging
from carepulse.sources import terminology
from carepulse.sources.tables import read_raw, read_table, saved, workspace


class Warehouse:
    """Models over the tables in ``folder`` for one measurement period.

    ``scratch`` is where derived tables (entries, flags) are written; when
    omitted a fresh folder under ``spark.checkpoint.dir`` is taken.  ``raw``,
    ``value_sets``, ``code_systems`` and ``flags`` replace the tables read from
    ``folder`` (for example rows just loaded, or flags already persisted).

    ``compat`` models the data as an older warehouse did: superseded bundles
    are read as well, and equal encounters come once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_start: dt.date = cms122.PERIOD_START,
        period_end: dt.date = cms122.PERIOD_END,
        scratch: str | None = None,
        raw: DataFrame | None = None,
        value_sets: DataFrame | None = None,
        code_systems: DataFrame | None = None,
        flags: DataFrame | None = None,
        entry_types: tuple[str, ...] | None = None,
        compat: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.start = period_start
        self.end = period_end
        self._scratch = scratch
        self._raw = raw
        self.entry_types = entry_types
        self.compat = compat
        # Row-level failures counted while tables were written.
        self.counted: Failures = {}
        if value_sets is not None:
            self.__dict__["value_sets"] = value_sets
        if code_systems is not None:
            self.__dict__["code_systems"] = code_systems
        if flags is not None:
            self.__dict__["flags"] = flags

    @cached_property
    def scratch(self) -> str:
        return self._scratch or workspace(self.spark, "warehouse")

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return saved(df, f"{self.scratch}/{name}-{uuid.uuid4().hex}")

    def keep(self, name: str, columns: list[str] | None = None, tests: TableTests | None = None) -> None:
        """Store one model, or some of its columns, for all later reads through this warehouse.

        Row-level ``tests`` are counted on the way, into ``counted``.
        """
        df = getattr(self, name)
        path = f"{self.scratch}/{name}-{uuid.uuid4().hex}"
        self.counted |= write_checked(df.select(*columns) if columns else df, path, tests)
        self.__dict__[name] = self.spark.read.parquet(path)

    # raw layer and terminology
    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else read_raw(self.spark, self.folder, "raw_bundles")

    @cached_property
    def value_sets(self) -> DataFrame:
        return read_table(self.spark, self.folder, "value_sets")

    @cached_property
    def code_systems(self) -> DataFrame:
        return read_table(self.spark, self.folder, "code_systems")

    def codes(self, oid: str) -> DataFrame:
        """A value set's codes, size-checked once and hinted for broadcast."""
        memo = self.__dict__.setdefault("_codes", {})
        if oid not in memo:
            memo[oid] = sized_broadcast(terminology.value_set_codes(self.value_sets, self.code_systems, oid))
        return memo[oid]

    # bundles
    @cached_property
    def flags(self) -> DataFrame:
        """Patient supersession flags, written once to a side table and read back."""
        path = f"{self.scratch}/patient_supersession"
        bundles.patient_supersession(self.raw).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def current(self) -> DataFrame:
        return bundles.all_bundles(self.raw) if self.compat else bundles.current_bundles(self.raw, self.flags)

    @cached_property
    def entries(self) -> DataFrame:
        """Stored entries, of ``entry_types`` only where those are given."""
        path = f"{self.scratch}/bundle_entries"
        entries = bundles.explode_entries(self.current)
        if self.entry_types:
            entries = entries.where(F.col("resource_type").isin(*self.entry_types))
        # Jobs that take all types read whole resources, and the patient model reads whole arrays.
        bundles.write_entries(entries, path, typed=self.entry_types not in (None, ("Patient",)))
        return bundles.read_entries(self.spark, path)

    # staging
    def stg(self, name: str) -> DataFrame:
        return staging.STAGING_MODELS[name](self.entries)

    @cached_property
    def stg_patient(self) -> DataFrame:
        return self.stg("stg_patient")

    @cached_property
    def stg_encounter(self) -> DataFrame:
        return staging.stg_encounter(self.entries, compat=self.compat)

    @cached_property
    def stg_condition(self) -> DataFrame:
        return self.stg("stg_condition")

    @cached_property
    def stg_observation(self) -> DataFrame:
        return self.stg("stg_observation")

    @cached_property
    def stg_observation_component(self) -> DataFrame:
        return staging.stg_observation_component(self.entries)

    @cached_property
    def stg_medication_request(self) -> DataFrame:
        return self.stg("stg_medication_request")

    # marts
    @cached_property
    def diabetes_conditions(self) -> DataFrame:
        return marts.diabetes_conditions(
            self.stg_condition, self.codes(terminology.DIABETES_OID), size_checked=True
        )

    @cached_property
    def dim_patient(self) -> DataFrame:
        return marts.dim_patient(self.stg_patient, self.diabetes_conditions)

    @cached_property
    def patient_context(self) -> DataFrame:
        """What facts and measures read of the dimension, stored once."""
        return self._stored("patient_context", self.dim_patient.select(*marts.PATIENT_CONTEXT))

    @cached_property
    def fact_encounter(self) -> DataFrame:
        return marts.fact_encounter(self.stg_encounter, self.patient_context)

    @cached_property
    def fact_condition(self) -> DataFrame:
        return marts.fact_condition(self.stg_condition, self.patient_context)

    @cached_property
    def fact_observation(self) -> DataFrame:
        return marts.fact_observation(self.stg_observation, self.patient_context)

    @cached_property
    def fact_medication_request(self) -> DataFrame:
        return marts.fact_medication_request(self.stg_medication_request, self.patient_context)

    @cached_property
    def fact_procedure(self) -> DataFrame:
        return marts.fact_procedure(staging.stg_procedure(self.entries), self.patient_context)

    @property
    def encounters(self) -> DataFrame:
        """Encounters for measures, which use none of the fact's patient columns: the fact where it is at hand."""
        return self.__dict__["fact_encounter"] if "fact_encounter" in self.__dict__ else self.stg_encounter

    # measures
    @cached_property
    def cms122_denominator(self) -> DataFrame:
        return cms122.cms122_denominator(self.patient_context, self.encounters, self.start, self.end)

    @cached_property
    def cms122_candidates(self) -> DataFrame:
        return cms122.cms122_hba1c_candidates(
            self.fact_observation, self.codes(terminology.HBA1C_LAB_TEST_OID), self.start, self.end,
            size_checked=True,
        )

    @cached_property
    def cms122_measure(self) -> DataFrame:
        return cms122.cms122_measure(self.cms122_denominator, self.cms122_candidates, self.start, self.end)

    @cached_property
    def ed_encounters(self) -> DataFrame:
        return cms111.ed_encounters(
            self.encounters, self.codes(terminology.ED_VISIT_OID), self.start, self.end,
            size_checked=True,
        )

    @cached_property
    def cms111_ed_visits(self) -> DataFrame:
        return cms111.cms111_ed_visits(self.ed_encounters)

    @cached_property
    def ed_admission_pairs(self) -> DataFrame:
        return cms111.ed_admission_pairs(self.cms111_ed_visits, self.encounters)

    @cached_property
    def cms111_measure(self) -> DataFrame:
        visits = self.cms111_ed_visits.drop("discharge_disposition_code").distinct()
        admitted = self._stored("admitted_visits", cms111.admitted(visits, self.encounters))
        return cms111.cms111_measure(admitted, self.start, self.end)

    MART_TABLES = (
        "dim_patient",
        "fact_encounter",
        "fact_condition",
        "fact_observation",
        "fact_medication_request",
        "cms122_measure",
        "cms111_measure",
    )

    def snapshot(
        self, path: str, tables=MART_TABLES, sub_documents: bool = True, suite: list[TableTests] | None = None
    ) -> "Warehouse":
        """Write the mart tables under ``path`` and return a warehouse reading them back.

        Tables are written in dependency order (dimension, facts, measures)
        and each is built from the tables already written, so the dimension
        is computed once rather than once per fact, every later query reads
        one consistent snapshot, and lineage is cut at each table.
        ``sub_documents=False`` leaves out the wide ``*_json`` columns.  The
        row-level tests of ``suite`` are counted as the tables are written, into
        ``counted`` of the returned warehouse.
        """
        snap = Warehouse(
            self.spark, self.folder, self.start, self.end, self.scratch, self._raw,
            self.value_sets, self.code_systems, compat=self.compat,
        )
        tests = {t.model: t for t in suite or []}
        snap.__dict__["_codes"] = self.__dict__.setdefault("_codes", {})
        snap.__dict__["entries"] = self.entries
        if "flags" in self.__dict__:
            snap.__dict__["flags"] = self.flags
        for name in staging.STAGING_MODELS:
            snap.__dict__[name] = getattr(self, name)
        for name in tables:
            df = getattr(snap, name)
            if not sub_documents:
                df = df.drop(*[c for c in df.columns if c.endswith("_json")])
            snap.counted |= write_checked(df, f"{path}/{name}", tests.get(name))
            snap.__dict__[name] = self.spark.read.parquet(f"{path}/{name}")
            if name == "dim_patient":
                snap.__dict__["patient_context"] = snap.dim_patient
        return snap
