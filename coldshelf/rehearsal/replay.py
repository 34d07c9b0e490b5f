"""Replay a stored table as a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from coldshelf.files import Folder, literal_glob, write_parquet
from coldshelf.streaming.feed import read_feed, create_stream_session

_PART_COLUMN = "replay_part"


class TableReplay:
    """Splits an existing table into pseudo-random partitions and feeds them to a stream."""

    def __init__(self, rows: DataFrame, folder: Folder, parts: int):
        spark = rows.sparkSession
        self._waiting = folder / "waiting"
        self._arrived = folder / "arrived"
        self._arrived.make()
        partition_id = pmod(xxhash64(monotonically_increasing_id()), lit(parts))
        write_parquet(
            rows.withColumn(_PART_COLUMN, partition_id),
            self._waiting,
            partition_by=_PART_COLUMN,
        )
        if not self._waiting.names():
            write_parquet(rows.limit(0), self._waiting / f"{_PART_COLUMN}=0")
        files = (
            spark.read.schema(rows.schema)
            .parquet(literal_glob(self._waiting.uri))
            .inputFiles()
        )
        max_files_per_trigger = max(1, math.ceil(len(files) / parts))
        self.stream = read_feed(
            create_stream_session(spark),
            self._arrived,
            rows.schema,
            max_files_per_trigger,
        )

    def deliver(self, parts: int | None = None) -> None:
        """Move the next `parts` partitions (default: all remaining) to the stream's input directory."""
        for name in self._waiting.names()[:parts]:
            (self._waiting / name).move_to(self._arrived / name.replace("=", "-"))
