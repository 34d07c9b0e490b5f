"""Helpers for reading Parquet file streams and processing them in micro-batches."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from coldshelf.files import Folder
from coldshelf.operators.upserts import Key
from coldshelf.scratch import scratch_scope
from coldshelf.sources.parquet import ParquetTable

ARRIVAL = "_arrival"
BATCHES_PER_MERGE = 16

_PARTITIONS = "spark.sql.shuffle.partitions"


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark`, capping shuffle partitions at the cluster's core count.

    A stream commits one state store per shuffle partition in every batch, and adaptive query execution
    cannot coalesce them, so the high partition count that suits batch jobs only adds overhead.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    num_partitions = min(
        int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    session.conf.set(_PARTITIONS, num_partitions)
    return session


def read_feed(
    spark: SparkSession,
    location: str | os.PathLike,
    schema: StructType,
    files_per_batch: int,
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, reading at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(os.fspath(location))


def with_arrival_time(stream_df: DataFrame) -> DataFrame:
    """Add an `ARRIVAL` column that sorts a file stream's rows in ingestion order, by file modification time.

    Other sources fall back to the batch timestamp.
    """
    try:
        file_metadata = stream_df.metadataColumn("_metadata")
        order_cols = (
            file_metadata[name].alias(name)
            for name in ("file_modification_time", "file_path", "row_index")
        )
        return stream_df.withColumn(ARRIVAL, struct(*order_cols))
    except AnalysisException:
        return stream_df.withColumn(ARRIVAL, current_timestamp())


def compact_periodically(table: ParquetTable, key: Key, batch_id: int) -> None:
    """Compact the small files in a job's internal table every `BATCHES_PER_MERGE` batches."""
    if (batch_id + 1) % BATCHES_PER_MERGE == 0:
        table.merge_small_files(key)


def for_each_batch(
    stream_df: DataFrame,
    progress: str | os.PathLike,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch and checkpoints to the `progress` folder."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_cleanup
    )
    return writer.option("checkpointLocation", os.fspath(progress))


def get_stream_id(spark: SparkSession, progress: str | os.PathLike) -> str:
    """Read a started stream's ID from its checkpoint. The ID changes exactly when batch IDs are reset."""
    return "stream " + json.loads(Folder(spark, progress).read_text("metadata"))["id"]


def drain(job: DataStreamWriter) -> None:
    """Run a job until it has processed all currently available data."""
    job.trigger(availableNow=True).start().awaitTermination()
