"""A streaming source over a directory of incoming Parquet files, with append and upsert sinks."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shiplag.session import ROCKSDB_STATE_STORE_CONF
from shiplag.sources.upserts import UpsertTable


@dataclass(frozen=True)
class FileStreamSource:
    """The input directory and checkpoint location of one streaming job. Both must be on shared storage.

    Without an `interval`, the job processes all available files and returns when done, which suits scheduled
    runs. With one, such as '30 seconds', it returns the query immediately and keeps running on that trigger.
    """

    folder: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)

    def append(self, stream_df: DataFrame, table_path: str) -> StreamingQuery:
        """Append a stream derived from this source to a Parquet table with exactly-once semantics."""
        return self.start(
            stream_df.writeStream.format("parquet").option("path", table_path)
        )

    def upsert(self, stream_df: DataFrame, table: UpsertTable) -> StreamingQuery:
        """Upsert new and changed rows of a stream derived from this source into `table`, one step per micro-batch."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_step = table.last_step()
            if last_step is None or last_step < batch_id:
                table.merge(batch_df, batch_id)
                # Retain the previous step's directories for one more step, for in-flight readers.
                table.retire(batch_id - 1)
            elif last_step == batch_id:
                # A replayed batch is already committed, but Spark only rebuilds its state if the rows are computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise ValueError(
                    f"{table.path} is ahead of {self.checkpoint}; the two must be kept together."
                )

        with _use_rocksdb_state_store(stream_df.sparkSession):
            return self.start(
                stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
            )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless the session is configured otherwise."""
    unset_keys = [
        key for key in ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
