"""Staged rows (written but not yet committed to their table) and the metrics collected during the write."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from coldshelf.errors import VerificationFailed
from coldshelf.files import literal_glob, write_parquet
from coldshelf.functions.rows import total
from coldshelf.operators.joins import Bounds, KeySet, is_integer
from coldshelf.operators.upserts import COPY_COUNT, Key
from coldshelf.scratch import scratch_folder
from coldshelf.sources.listing import get_input_files


@dataclass(frozen=True)
class StagedData:
    """The `rows` staged at `path`, with their write metrics.

    Attributes:
        copies: The original row count, including any exact duplicates collapsed before the write.
        bounds: The min and max of the first `key` column, if it has an integer type.
    """

    path: str
    rows: DataFrame
    key: Key
    row_count: int
    copies: int
    bounds: Bounds | None

    @cached_property
    def files(self) -> list[str]:
        return get_input_files(self.rows) if self.row_count else []

    @cached_property
    def keys(self) -> KeySet:
        return KeySet(self.rows.select(*self.key), self.bounds)

    @cached_property
    def distinct_keys(self) -> KeySet:
        """Deduplicated `keys`, for non-unique keys such as foreign keys."""
        return KeySet(self.keys.rows.distinct(), self.bounds)

    def require_usable_keys(self, table_name: str) -> None:
        if invalid_count := self.row_count and self.row_count - self.keys.count():
            raise VerificationFailed(
                f"{invalid_count} of {self.row_count} rows of {table_name} have a null or repeated key"
            )


class RowCounter:
    """Counts `rows` during the write. Do not shuffle downstream, or retried tasks would be double-counted."""

    def __init__(self, rows: DataFrame, key: Key, with_copies: bool = False):
        self._key, self._observation = key, Observation()
        metrics = {
            "row_count": count("*"),
            "copies": total(COPY_COUNT) if COPY_COUNT in rows.columns else count("*"),
        }
        if key and is_integer(key[0], rows):
            metrics |= {"least": F.min(key[0]), "greatest": F.max(key[0])}
        metric_cols = (expr.alias(name) for name, expr in metrics.items())
        observed_df = rows.observe(self._observation, *metric_cols)
        self.rows = observed_df if with_copies else observed_df.drop(COPY_COUNT)

    def written_to(self, path: str, *partition_by: str) -> StagedData:
        metrics = self._observation.get
        schema = self.rows.drop(*partition_by).schema
        staged_df = self.rows.sparkSession.read.schema(schema).parquet(path)
        bounds = (metrics["least"], metrics["greatest"]) if "least" in metrics else None
        return StagedData(
            path, staged_df, self._key, metrics["row_count"], metrics["copies"], bounds
        )


def stage_in_scratch(
    rows: DataFrame, key: Key = (), with_copies: bool = False
) -> StagedData:
    """Stage `rows` in a scratch folder. `with_copies` keeps the `COPY_COUNT` column for a later recount."""
    counter = RowCounter(rows, key, with_copies)
    folder = scratch_folder(rows.sparkSession) / "rows"
    write_parquet(counter.rows, folder)
    return counter.written_to(literal_glob(folder.uri))
