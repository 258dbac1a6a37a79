"""Patient-feed ingestion as a Structured Streaming file stream.

Every arriving file name is looked up in keyed state: a name that was loaded or
quarantined before, by this stream or by an earlier load, is passed over.  The
state lives in a RocksDB store, so the work of a micro-batch follows the files
that arrive, not the size of the raw table.  Only names and sizes travel to the
state; contents are then read from the files that are new.

``foreachBatch`` loads those with the same steps as the batch feed (validate,
append raw rows, quarantine, manifest rows).  Each micro-batch is a load of its
own id, so a batch replayed after a failure leaves out what it had appended.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from carepulse.sources import landing as lf
from carepulse.sources import manifest as mf
from carepulse.sources.ingest import LoadContext, RawStore, ingest_files, quarantined_names
from carepulse.sources.tables import LANDING_SCHEMA


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of files arriving in a landing folder, as a landing listing.

    Limit ``max_files_per_trigger`` for folders that fill quickly: a batch lists its new files on the driver.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder)
    return files.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content").cast("string").alias("content"),
    )


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType = LANDING_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over a Parquet table that grows by files; by default a table of landing listings.

    ``path`` is a folder of files, or one file, in which case its folder is
    watched for that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
ARRIVAL = "file_name string, files long, bytes long, origin string, path string"


class FirstArrival(StatefulProcessor):
    """One row per file name and micro-batch; ``origin`` and ``path`` are set when the name is new.

    Of several files that bring a new name at once, the earliest written counts.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.seen.update((True,))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        files = pd.concat(list(rows)).sort_values(["modified_at", "path"])
        first = files.iloc[0]
        new = not self.seen.exists()
        if new:
            self.seen.update((True,))
        size = {"file_name": key[0], "files": len(files), "bytes": int(files["length"].fillna(0).sum())}
        yield pd.DataFrame([{**size, "origin": first["origin"] if new else None, "path": first["path"] if new else None}])

    def close(self) -> None:
        pass


def new_arrivals(files: DataFrame, known: DataFrame) -> DataFrame:
    """The stream's patient files by name (see :class:`FirstArrival`); ``known`` names count as seen from the start."""
    patient = (lf.feed_of(F.col("file_name")) == "patient") & F.col("file_name").endswith(lf.JSON_SUFFIX)
    arrivals = files.where(patient).select("file_name", "path", "modified_at", "length", F.col("_metadata.file_path").alias("origin"))
    return arrivals.groupBy("file_name").transformWithStateInPandas(
        FirstArrival(), ARRIVAL, "Update", "None", known.select("file_name").distinct().groupBy("file_name")
    )


def start_patient_stream(
    spark: SparkSession,
    files: DataFrame,
    store: RawStore,
    ctx: LoadContext,
    manifest_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; each micro-batch is one audited patient load.

    A batch's load id is that of ``ctx`` with the batch number, so that a
    repeated batch closes the same load.  ``files`` is a stream of
    :func:`landing_stream` or :func:`table_stream`.
    """
    stage = lf.STAGE_NAMES["patient"]
    known = store.table(spark).select(F.col("source_filename").alias("file_name"))
    rejected = quarantined_names(spark, quarantine_path, "patient")
    known = known if rejected is None else known.unionByName(rejected)

    def load_batch(arrived: DataFrame, epoch_id: int) -> None:
        load = replace(ctx, load_id=f"{ctx.load_id}-{epoch_id}")
        arrived = arrived.persist()
        try:
            meta = arrived.agg(F.coalesce(F.sum("files"), F.lit(0)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("b")).first()
            common = dict(
                load_id=load.load_id, stage_name=stage, file_count=int(meta["n"]), total_bytes=int(meta["b"]),
                user=ctx.user, role=ctx.role,
            )
            mf.append_manifest_row(spark, manifest_path, status=mf.PENDING, **common)
            try:
                result = ingest_files(spark, _unloaded(arrived, load), store, load, quarantine_path)
            except Exception as err:
                mf.append_manifest_row(
                    spark, manifest_path, status=mf.FAILED, rows_loaded=0, rows_rejected=0,
                    error_message=mf.error_payload(err, mf.now()), **common,
                )
                raise
            mf.append_manifest_row(
                spark, manifest_path, status=result.status, rows_loaded=result.rows_loaded,
                rows_rejected=result.rows_rejected, **common,
            )
        finally:
            arrived.unpersist()

    def _unloaded(arrived: DataFrame, load: LoadContext) -> DataFrame:
        """The new files with their contents, without what this load appended before it was repeated."""
        new = arrived.where("path is not null").select("path", "origin")
        # Spark gives these paths in their URL form.
        origins = [unquote(row["origin"]) for row in new.select("origin").distinct().collect()]
        own = store.loaded_by(spark, load.load_id).select(F.col("source_filename").alias("file_name"))
        done = quarantined_names(spark, quarantine_path, "patient", load.load_id)
        own = own if done is None else own.unionByName(done)
        listed = read_listing(spark, files, origins).join(F.broadcast(new.select("path")), "path", "left_semi")
        return lf.route_files(listed, with_content=True).join(own, "file_name", "left_anti")

    previous = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        writer = new_arrivals(files, known).writeStream.outputMode("update").foreachBatch(load_batch)
        writer = writer.option("checkpointLocation", checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_listing(spark: SparkSession, files: DataFrame, origins: list[str]) -> DataFrame:
    """The rows of the listing stream ``files`` that come from the files in ``origins``."""
    if not origins:
        return spark.createDataFrame([], LANDING_SCHEMA)
    if all(origin.endswith(".parquet") for origin in origins):
        return spark.read.schema(LANDING_SCHEMA).parquet(*origins)
    return lf.read_landing_folder(spark, origins)


def run_patient_stream(
    spark: SparkSession,
    files: DataFrame,
    store: RawStore,
    ctx: LoadContext,
    manifest_path: str,
    quarantine_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Process every file available now, stop, and return the raw rows of all this stream's batches."""
    query = start_patient_stream(spark, files, store, ctx, manifest_path, quarantine_path, checkpoint_path)
    query.awaitTermination()
    return store.table(spark).where(F.col("load_id").startswith(f"{ctx.load_id}-"))
