"""Read Parquet tables as streams, and merge streams into stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from emberline.execution import cached
from emberline.schema import SCHEMAS
from emberline.sources import storage
from emberline.sources.stored_table import Routes, StoredTable, merge_together
from emberline.sources.tables import (
    create_small_dataframe,
    repartition_small_file,
    table_path,
)

_UNBOUNDED_DURATION = "36500d"
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    Without an ``interval``, the query processes all available data and stops. With one, such as ``"30 seconds"``, it
    keeps polling for new files. ``files_per_batch`` caps each micro-batch; remaining files go into later batches.
    """

    interval: str | None = None
    files_per_batch: int = 1000


def read_stream(spark: SparkSession, data_dir: str, name: str, pace: Pace) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = table_path(data_dir, name)
    storage.require_paths(spark, "input table", path)
    # By default, Spark silently skips files more than a week older than the newest file it has seen.
    options = {
        "maxFilesPerTrigger": pace.files_per_batch,
        "maxFileAge": _UNBOUNDED_DURATION,
    }
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    if not storage.is_file(spark, path):
        return reader.parquet(path)
    # A streaming source must be a directory or a glob pattern, so wrap a single file's name in a glob.
    return repartition_small_file(
        reader.parquet(table_path(data_dir, f"{{{name}}}")), path
    )


def deduplicate_stream(rows: DataFrame, *key: str) -> DataFrame:
    """Emit one row per key in the first micro-batch that contains it, dropping duplicates however late they arrive.

    The state stores only keys and uses no watermark. Rows are first deduplicated within each input partition, so a
    heavily duplicated key does not cause skew.
    """
    locally_deduped_df = rows.withColumn(
        "_reader", spark_partition_id()
    ).dropDuplicates([*key, "_reader"])
    return locally_deduped_df.drop("_reader").dropDuplicates(list(key))


class PendingRowBuffer(NamedTuple):
    """Buffers the unresolved rows selected by ``pick`` in ``table``, to be unioned with the next micro-batch."""

    table: StoredTable
    pick: Callable[[DataFrame], DataFrame]


def run_stream(
    rows: DataFrame,
    routes: Routes,
    out_dir: str,
    pace: Pace,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    waiting: PendingRowBuffer | None = None,
) -> None:
    """Apply ``prepare`` to each micro-batch and merge the result into the tables in ``routes``.

    Writes are idempotent by batch ID: if Spark replays a batch after a restart, tables that already committed it skip
    it. The ``waiting`` buffer is written last, so a replay sees its state from before the batch.
    """
    tables = [*routes, waiting.table] if waiting else list(routes)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        idempotency_key = f"batch {batch_id}"
        if all(table.has(idempotency_key) for table in tables):
            # Stateful operators commit their state only when the batch is evaluated, so force a no-op write.
            batch.write.format("noop").mode("append").save()
        elif waiting:
            with cached(batch.unionByName(waiting.table.read())) as pending_df:
                merge_together(prepare(pending_df), routes, idempotency_key)
                waiting.table.replace(waiting.pick(pending_df), idempotency_key)
        else:
            merge_together(prepare(batch), routes, idempotency_key)

    empty_df = create_small_dataframe(rows.sparkSession, [], rows.schema.toDDL())
    prepared_df = prepare(empty_df)
    for table, transform in routes.items():
        table.create(transform(prepared_df))
    if waiting:
        waiting.table.create(empty_df)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _use_rocksdb_state_store(rows.sparkSession):
        query = writer.start(checkpointLocation=f"{out_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session already configures a store.

    Arbitrarily late data is accepted, so state never expires and must not be limited by the JVM heap.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
