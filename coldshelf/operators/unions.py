"""Helpers to union per-table results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    The unions form a balanced tree, which keeps query analysis fast for hundreds of tables.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_labelled(
    dfs: Mapping[object, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, adding each one's mapping key as a leading `label_column`."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
