"""A compact summary of a table's keys, which another site can use to find rows missing from the table.

The summary is a split-block Bloom filter stored as a table: a key sets one bit in each of the eight
words of one block. It is built by an aggregation and probed by a join, so unlike Spark's own Bloom
filter it never has to fit into one JVM. A key that is present is never reported missing; about
0.4% of missing keys are false positives and go undetected.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from coldshelf.files import Folder, literal_glob
from coldshelf.functions.rows import is_true
from coldshelf.operators.upserts import Key

BITS_PER_KEY = 12

_WORD_COLUMNS = [f"_word{index}" for index in range(8)]
_BLOCK_COLUMN = "_block"
_BLOCKS_PER_FILE = 2_000_000
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of `block_count` blocks over keys of `key_types`. Only non-empty `blocks` are stored."""

    blocks: DataFrame
    block_count: int
    key_types: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame, key: Key) -> KeyBloomFilter:
        block_count = max(
            1, math.ceil(df.count() * BITS_PER_KEY / (64 * len(_WORD_COLUMNS)))
        )
        key_types = {name: df.schema[name].dataType.simpleString() for name in key}
        word_aggs = (
            bit_or(mask).alias(word) for word, mask in _bit_masks(key_types).items()
        )
        return cls(
            df.groupBy(_block(key_types, block_count)).agg(*word_aggs),
            block_count,
            key_types,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | os.PathLike) -> KeyBloomFilter:
        folder = Folder(spark, path)
        schema = ", ".join(f"{name} bigint" for name in (_BLOCK_COLUMN, *_WORD_COLUMNS))
        blocks_df = spark.read.schema(schema).parquet(literal_glob(folder.uri))
        return cls(blocks_df, **json.loads(folder.read_text(_LAYOUT_FILE)))

    def save(self, path: str | os.PathLike) -> None:
        """Write the filter to a new folder, using few files to limit Parquet footer overhead."""
        folder = Folder(self.blocks.sparkSession, path)
        num_files = math.ceil(self.block_count / _BLOCKS_PER_FILE)
        self.blocks.repartition(num_files, _BLOCK_COLUMN).write.parquet(folder.uri)
        layout = {"block_count": self.block_count, "key_types": self.key_types}
        folder.create(_LAYOUT_FILE, json.dumps(layout))

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        probe_df = df.select("*", _block(self.key_types, self.block_count))
        masks = _bit_masks(self.key_types).items()
        all_bits_set = reduce(
            and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks)
        )
        joined_df = probe_df.join(self.blocks, _BLOCK_COLUMN, "left")
        return joined_df.filter(~is_true(all_bits_set)).drop(
            _BLOCK_COLUMN, *_WORD_COLUMNS
        )


def _hash(key_types: dict[str, str], seed: int) -> Column:
    return xxhash64(
        lit(seed), *(col(name).try_cast(dtype) for name, dtype in key_types.items())
    )


def _block(key_types: dict[str, str], block_count: int) -> Column:
    return pmod(_hash(key_types, seed=1), lit(block_count)).alias(_BLOCK_COLUMN)


def _bit_masks(key_types: dict[str, str]) -> dict[str, Column]:
    """Return a key's single-bit mask for each word, each derived from six bits of the same hash."""
    key_hash = _hash(key_types, seed=2)
    one = lit(1).cast("long")
    return {
        word: call_function(
            "shiftleft", one, shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
