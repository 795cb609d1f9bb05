"""Maintain the latest record for each service through incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, pmod, to_date, unix_date, xxhash64

from wavetally.functions.aggregates import latest_record
from wavetally.functions.values import filled
from wavetally.sources.keyed import KeyedTable
from wavetally.workspace import materialize, scratch_scope

STORED_COLUMNS = (
    "report_id",
    "report_date",
    "wave_id",
    "platce_id",
    "cu_ref_no",
    "ca_ref_no",
    "service_type",
    "service_state",
    "status_reason",
    "tariff",
    "fee",
)


def current_services_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of latest reported values and `first_seen` dates, keyed by `service_id`."""
    return KeyedTable(spark, path, ["service_id"], combine=_get_latest_per_service)


def upsert_services(batch_df: DataFrame, store: KeyedTable, **progress) -> None:
    """Upsert service records into the store.

    The latest record is chosen by report order rather than arrival order, so the upsert is
    idempotent and batches may arrive out of order.
    """
    valid_df = batch_df.filter(filled("service_id", "report_date"))
    store.upsert(
        _get_latest_per_service(valid_df.withColumn("first_seen", col("report_date"))),
        **progress,
    )


def upsert_by_arrival(
    services_df: DataFrame, store: KeyedTable, batch_days: int = 1
) -> None:
    """Upsert `services_df` in batches of `batch_days` days by arrival date, oldest first.

    The store checkpoints a checksum of each completed batch's `report_id` values. Later calls skip
    only batches with a matching checksum, so an interrupted run can resume. Regardless of the batch
    count, the source is read twice: to compute checksums and to stage pending rows partitioned by batch.
    """
    arrival_date = to_date("loaded_at")
    batch_start = date_sub(arrival_date, pmod(unix_date(arrival_date), lit(batch_days)))
    batched_df = services_df.select(
        "service_id", *STORED_COLUMNS, batch_start.alias("batch")
    )
    checksum = F.sum(xxhash64("report_id").cast("decimal(38,0)")).cast("string")
    completed_batches = store.progress.get("batches", {})
    checksums = sorted(batched_df.groupBy("batch").agg(checksum).collect())
    pending_batches = {
        batch: checksum
        for batch, checksum in checksums
        if completed_batches.get(str(batch)) != checksum
    }
    with scratch_scope():
        staged_df = materialize(
            batched_df.filter(col("batch").isin(*pending_batches)), "batches", "batch"
        )
        for batch, checksum in pending_batches.items():
            completed_batches = completed_batches | {str(batch): checksum}
            upsert_services(
                staged_df.filter(col("batch") == batch),
                store,
                batches=completed_batches,
            )
    if not store.exists:
        # No data has arrived yet. Create an empty table, which is clearer than a missing one.
        upsert_services(services_df, store)


def _get_latest_per_service(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy("service_id").agg(
        latest_record(*STORED_COLUMNS).alias("row"),
        F.min("first_seen").alias("first_seen"),
    )
    return latest_df.select(
        "service_id", *(f"row.{name}" for name in STORED_COLUMNS), "first_seen"
    )
