"""Helpers for reading raw rows as a stream and writing streams to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatbook.schemas import RAW_INCIDENTS
from beatbook.session import CODEGEN_METHOD_LIMIT_SETTINGS, default_settings
from beatbook.storage.files import escape_glob_path
from beatbook.storage.scratch import short_lived_scratch
from beatbook.storage.warehouse import Warehouse

# Rows may be arbitrarily late, so state never expires. It is kept on disk unless the session overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(
    spark: SparkSession, folder: str, files_per_batch: int | None = 10_000
) -> DataFrame:
    """Stream raw rows from Parquet files anywhere under ``folder``, regardless of file age."""
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return (
        spark.readStream.schema(RAW_INCIDENTS)
        .options(**options)
        .parquet(escape_glob_path(folder))
    )


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch of new or updated rows and its batch ID.

    On restart Spark retries the unfinished batch with the same ID, and tables apply each ID only once,
    which gives exactly-once semantics. Without ``interval`` the stream processes all available data and
    returns; with one, like ``"1 minute"``, it runs until it is stopped.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with short_lived_scratch(spark):
            write_batch(batch_df, f"{job_name}#{batch_number}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = _STATE_STORE_CONF | CODEGEN_METHOD_LIMIT_SETTINGS
    if spark.sparkContext.master.startswith("local"):
        # Streams do not coalesce small shuffle partitions, and Spark's default count is far too high for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", warehouse.stream_checkpoint(job_name))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
