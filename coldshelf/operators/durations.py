"""Predict table transfer durations from historical runs.

A transfer's duration is its scheduled sleep time, which is known in advance, plus its processing
time, which is fitted: a per-row cost for each table, an extra per-row cost for moves, and a
per-batch cost.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, greatest, lit, when

from coldshelf.errors import InvalidJob
from coldshelf.files import Folder
from coldshelf.functions.times import seconds_between
from coldshelf.operators.history import attempts
from coldshelf.operators.joins import join_lookup
from coldshelf.operators.schedules import parse_job_specs
from coldshelf.pace import DEFAULT_BATCH_SIZE
from coldshelf.scratch import materialize
from coldshelf.status import Status

_MODEL_FILE = "duration_model.json"

# Iteratively reweighting by 1 / |error| approximates a least absolute deviations fit, which is
# robust to outliers such as a few stalled transfers.
_FIT_ITERATIONS = 3


def get_transfer_durations(writes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return completed attempts with their schedule settings and `actual_seconds`."""
    settings = parse_job_specs(schedules).select(
        "scheduler_id", "batch_size", "sleep_time", "is_move"
    )
    actual_seconds = seconds_between(col("started_at"), col("ended_at")).cast("double")
    completed = attempts(writes).filter(col("last_status") == Status.COMPLETED)
    durations = completed.withColumn("actual_seconds", actual_seconds).dropna(
        subset="actual_seconds"
    )
    return join_lookup(materialize(durations), settings, ["scheduler_id"], "inner")


def _rows() -> Column:
    return greatest("target_total_rows", lit(0)).cast("double")


def _batch_count() -> Column:
    batch_size = when(col("batch_size") > 0, col("batch_size")).otherwise(
        DEFAULT_BATCH_SIZE
    )
    return when(col("target_total_rows").isNull(), 1).otherwise(
        ceil(_rows() / batch_size)
    )


def _total_sleep_time() -> Column:
    return _batch_count().cast("double") * greatest("sleep_time", lit(0))


def _feature_columns(tables: Sequence[str]) -> list[Column]:
    def row_count_if(condition: Column) -> Column:
        return when(condition, _rows()).otherwise(0.0)

    table_features = (row_count_if(col("table_name") == name) for name in tables)
    return [
        _rows(),
        row_count_if(col("is_move")),
        _batch_count().cast("double"),
        *table_features,
    ]


@dataclass(frozen=True)
class DurationModel:
    """Linear model of transfer duration.

    Input columns: `table_name`, `target_total_rows`, `batch_size`, `sleep_time` and `is_move`.
    """

    tables: Sequence[str]
    coefficients: Sequence[float] = ()
    intercept: float = 0.0

    @classmethod
    def fit(cls, transfers: DataFrame, tables: Sequence[str]) -> DurationModel:
        """Fit on `get_transfer_durations` output. If it is empty, only sleep time is predicted."""
        model = cls(list(tables))
        if transfers.isEmpty():
            return model
        regression = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-6
        )
        for _ in range(_FIT_ITERATIONS):
            abs_error = F.abs(col("actual_seconds") - model.seconds())
            training_data = transfers.select(
                array_to_vector(array(*_feature_columns(tables))).alias("features"),
                (col("actual_seconds") - _total_sleep_time()).alias("label"),
                (1 / greatest(abs_error, lit(1.0))).alias("weight"),
            )
            fitted = regression.fit(training_data)
            model = cls(
                list(tables), fitted.coefficients.toArray().tolist(), fitted.intercept
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str | os.PathLike) -> DurationModel:
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, path: str | os.PathLike) -> None:
        if not Folder(spark, path).create(_MODEL_FILE, json.dumps(asdict(self))):
            raise InvalidJob(f"{os.fspath(path)} already holds a model")

    def seconds(self) -> Column:
        """Return the predicted duration in seconds, which is never negative."""
        terms = (
            feature * weight
            for feature, weight in zip(_feature_columns(self.tables), self.coefficients)
        )
        return _total_sleep_time() + greatest(sum(terms, lit(self.intercept)), lit(0.0))
