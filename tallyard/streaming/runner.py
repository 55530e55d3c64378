"""Exactly-once micro-batch processing on top of :class:`~tallyard.sources.store.Store`."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tallyard.session import set_defaults
from tallyard.sources.outputs import Output
from tallyard.sources.schemas import create_empty_df
from tallyard.sources.scratch import stage, staging_scope
from tallyard.sources.store import Store

# Use RocksDB: deduplication without a watermark keeps one key per row, too many for the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchStep = Callable[[DataFrame, Store], Mapping[str, Output]]


def run_stream(
    df: DataFrame, target: Store, process_batch: BatchStep, every: str | None = None
) -> Store:
    """Write a stream to the target through ``process_batch``, and return the updated store.

    ``process_batch`` takes a micro-batch and the current store and returns the outputs to write.
    These are committed atomically with the batch ID, so a batch that is replayed after a restart
    is detected and skipped.
    """
    spark = target.spark
    set_defaults(spark, STATE_SETTINGS)

    def commit_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        with staging_scope():
            # Even a replayed batch must be consumed so that Spark commits its state store.
            batch_df = stage(batch_df, reader=spark)
            store = Store(spark, target.uri)
            if store.batch_id is None or batch_id > store.batch_id:
                store.update(process_batch(batch_df, store), batch_id)
            elif batch_id < store.batch_id:
                raise RuntimeError(
                    f"the checkpoint in {target.uri} is older than its tables"
                )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target.uri}/_checkpoint")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if Store(spark, target.uri).batch_id is None:
        commit_batch(create_empty_df(spark, df.schema), batch_id=None)
    return Store(spark, target.uri)
