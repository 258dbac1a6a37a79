"""Notices of poor HbA1c control as patient bundles arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.terminology import in_value_set
from carepulse.plans.bundles import explode_entries
from carepulse.plans.cms122 import POOR_CONTROL_THRESHOLD
from carepulse.plans.staging import stg_observation
from carepulse.sources.tables import path_exists

NOTICE_SCHEMA = (
    "observation_id string, patient_id string, hba1c_value double, effective_datetime timestamp, notified_at timestamp"
)


def poor_control_notices(raw: DataFrame, hba1c_codes: DataFrame) -> DataFrame:
    """One notice per final HbA1c result above 9.0 in these bundles, from its first such delivery.

    Among several deliveries at that time the greatest value wins, then the
    latest result time, then the greatest patient id.
    """
    results = stg_observation(explode_entries(raw)).where(
        (F.col("status") == "final")
        & (F.col("value_quantity") > POOR_CONTROL_THRESHOLD)
        & F.col("observation_id").isNotNull()
    )
    found = in_value_set(results, "observation_code_system", "observation_code", hba1c_codes)
    # max() of a negated time picks the first delivery and, within it, the greatest values.
    best = F.max(F.struct(-F.unix_micros("loaded_at"), "value_quantity", "effective_datetime", "patient_id", "loaded_at"))
    return found.groupBy("observation_id").agg(best.alias("best")).select(
        "observation_id",
        F.col("best.patient_id").alias("patient_id"),
        F.col("best.value_quantity").alias("hba1c_value"),
        F.col("best.effective_datetime").alias("effective_datetime"),
        F.col("best.loaded_at").alias("notified_at"),
    )


def run_poor_control_alerts(
    spark: SparkSession, bundles: DataFrame, hba1c_codes: DataFrame, notices_path: str, checkpoint_path: str
) -> DataFrame:
    """Append notices for all bundles that the stream has now; returns the whole notice table.

    Reloaded histories deliver old results again, so each batch leaves out
    every observation that has its notice.  This also makes a batch that is
    repeated after a failure, or a restart from ``checkpoint_path``, append
    nothing twice.
    """

    def notify(batch: DataFrame, _: int) -> None:
        notices = poor_control_notices(batch, hba1c_codes)
        if path_exists(spark, notices_path):
            told = spark.read.schema(NOTICE_SCHEMA).parquet(notices_path).select("observation_id")
            notices = notices.join(told, "observation_id", "left_anti")
        notices.write.mode("append").parquet(notices_path)

    query = (
        bundles.writeStream.foreachBatch(notify)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, notices_path):
        return spark.createDataFrame([], NOTICE_SCHEMA)
    return spark.read.schema(NOTICE_SCHEMA).parquet(notices_path)
