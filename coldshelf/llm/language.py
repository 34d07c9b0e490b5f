"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a context tree that counts the bytes following each context of up to `order` bytes.
The trees are frozen after training, and a text is assigned the language that encodes it in the fewest bits.

A byte n-gram is packed into one integer, a *gram*: a sentinel 1 followed by the bytes. Dropping the last
byte gives its context, and dropping the first byte gives the n-gram of the next lower order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    row_number,
    when,
    xxhash64,
)

from coldshelf.llm.batches import (
    Batches,
    as_bytes,
    flatten_binary,
    map_batches,
    map_binary,
    run_starts,
)
from coldshelf.llm.tables import stored, materialize_with_metrics
from coldshelf.operators.joins import join_lookup

UNDETERMINED = "und"
MAX_ORDER = 6

# Code lengths are summed as fixed-point integers so that totals do not depend on how a text was batched.
_UNITS_PER_BIT = 1 << 24
_BLOCK_BYTES = 1 << 20
_CODE_LENGTH_CACHE_SIZE = 4 << 20
_EMPTY_NGRAM = 1
_LEADING_ONES = 1 << 8 * np.arange(MAX_ORDER + 2, dtype=np.int64)


def _drop_first_byte(grams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram. The n-grams must be non-empty."""
    sentinel = _LEADING_ONES[np.searchsorted(_LEADING_ONES, grams, "right") - 2]
    return grams & sentinel - 1 | sentinel


def _iter_longest_ngrams(
    data: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's start offset and the longest n-gram ending at each byte, within text boundaries."""
    for start in range(0, len(data), _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, len(data))
        padded = np.concatenate(
            [np.zeros(max(7 - start, 0), np.uint8), data[max(start - 7, 0) : end]]
        )
        byte_windows = np.ndarray(end - start, ">i8", padded, strides=(1,)).astype(
            np.int64
        )
        sentinel = np.full(end - start, _LEADING_ONES[order + 1])
        for context_len in reversed(range(order)):
            positions = bounds + context_len - start
            sentinel[positions[(positions >= 0) & (positions < end - start)]] = (
                _LEADING_ONES[context_len + 1]
            )
        yield start, byte_windows & sentinel - 1 | sentinel


def _search_sorted_keys(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return indices, keys[indices] == targets


class ContextTree:
    """N-gram counts for one language, using escape method C with exclusion (Moffat, 1990).

    A context escapes to the next shorter one with a weight equal to the number of distinct bytes seen
    after it. Those bytes are then excluded, so the probabilities of all 256 bytes sum to exactly one.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """`grams` must be sorted and include the lower-order suffixes of every n-gram."""
        self.grams, self.counts = grams, counts
        context_starts = run_starts(grams >> 8)
        self.contexts = grams[context_starts] >> 8
        self.totals = np.add.reduceat(counts, context_starts)
        self.distinct = np.diff(context_starts, append=len(grams))
        self.ruled_out = np.add.reduceat(
            counts[_search_sorted_keys(grams, _drop_first_byte(grams))[0]],
            context_starts,
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        while len(pending):
            node, has_context = _search_sorted_keys(self.contexts, grams >> 8)
            leaf, has_gram = _search_sorted_keys(self.grams, grams)
            weight = np.where(has_gram, self.counts[leaf], self.distinct[node])
            total_weight = self.totals[node] + self.distinct[node] - excluded
            bits[pending] += np.where(has_context, np.log2(total_weight / weight), 0)
            at_root = grams >> 8 == _EMPTY_NGRAM
            bits[pending[at_root & ~has_gram]] += np.log2(
                max(256 - self.distinct[0], 1)
            )
            escaped = ~has_gram & ~at_root
            pending = pending[escaped]
            grams = _drop_first_byte(grams[escaped])
            excluded = (has_context * self.ruled_out[node])[escaped]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: Mapping[str, ContextTree]


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for language_idx, language in enumerate(languages.dictionary):
            texts = batch["bytes"].filter(languages.indices.to_numpy() == language_idx)
            for _, grams in _iter_longest_ngrams(*flatten_binary(texts), order):
                counts = pd.Series(grams).value_counts(sort=False)
                while len(counts):
                    grams = counts.index.to_numpy()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(grams)),
                            "gram": grams,
                            "n": counts.to_numpy(),
                        }
                    )
                    counts = (
                        counts.groupby(_drop_first_byte(grams))
                        .sum()
                        .drop(_EMPTY_NGRAM, errors="ignore")
                    )


def _sample_training_texts(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, independently of partitioning."""
    texts = labelled.where("lang IS NOT NULL AND text != ''").select(
        col("lang").cast("string"),
        as_bytes("text").alias("bytes"),
        xxhash64("text").alias("hash"),
    )
    hashes = stored(texts.select("lang", "hash").distinct())
    # Hashes are uniformly distributed, so prefilter on estimated rank to avoid a full sort per language.
    estimated_rank = (col("hash") / 2.0**64 + 0.5) * col("count")
    with_counts = join_lookup(
        hashes, stored(hashes.groupBy("lang").count()), ["lang"], "inner"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("hash"))
    ranked = with_counts.where(
        estimated_rank <= 2 * texts_per_language + 64
    ).withColumn("place", rank)
    cutoffs = (
        ranked.where(col("place") <= texts_per_language)
        .groupBy("lang")
        .agg(F.max("hash").alias("last"))
    )
    sample = join_lookup(texts, stored(cutoffs), ["lang"], "inner").where(
        "hash <= last"
    )
    return sample.select("lang", "bytes").distinct()


def train_language_model(
    labelled: DataFrame,
    order: int = 4,
    texts_per_language: int = 1000,
    max_grams: int = 20_000_000,
) -> LanguageModel:
    """Train a model on `text` and `lang`. Rows missing either are skipped, and duplicates count once.

    Args:
        order: Maximum context length in bytes, at most `MAX_ORDER`.
        texts_per_language: Number of full texts to sample for each language.
        max_grams: Maximum number of n-grams. Larger models are rejected because the model is broadcast,
            at up to 48 bytes per n-gram.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    texts = _sample_training_texts(labelled, texts_per_language)
    partial_counts = map_batches(
        texts, partial(_count_ngrams, order=order), "lang string, gram long, n long"
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        grams=count("*"),
    )
    if metrics["grams"] > max_grams:
        raise ValueError(
            f"the model has {metrics['grams']} grams: lower order or texts_per_language"
        )
    counts_pdf = counts.toArrow().to_pandas(categories=["lang"]).sort_values("gram")
    trees = {
        language: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy())
        for language, rows in counts_pdf.groupby("lang", observed=True)
    }
    return LanguageModel(order, dict(sorted(trees.items())))


class _CodeLengthScorer:
    """Sums code lengths within a task. Text has few distinct n-grams, so tree lookups are cached per n-gram."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._grams = pd.Index([], np.int64)
        self._lengths = np.empty((0, len(self._model.trees)), np.int64)

    def _code_lengths(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        if self._lengths.size > _CODE_LENGTH_CACHE_SIZE:
            self._forget()
        cache_indices = self._grams.get_indexer(grams)
        if (is_miss := cache_indices < 0).any():
            new_grams, inverse = np.unique(grams[is_miss], return_inverse=True)
            cache_indices[is_miss] = len(self._grams) + inverse
            bits = np.array(
                [tree.code_lengths(new_grams) for tree in self._model.trees.values()]
            )
            new_lengths = np.rint(
                bits.reshape(-1, len(new_grams)).T * _UNITS_PER_BIT
            ).astype(np.int64)
            self._grams, self._lengths = self._grams.append(
                pd.Index(new_grams)
            ), np.vstack([self._lengths, new_lengths])
        return (
            np.ascontiguousarray(lengths)[cache_indices] for lengths in self._lengths.T
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, bounds = flatten_binary(texts)
        totals = np.zeros((len(texts), len(self._model.trees)), np.int64)
        for start, grams in _iter_longest_ngrams(data, bounds, self._model.order):
            block_bounds = np.clip(bounds - start, 0, len(grams))
            text_indices = np.flatnonzero(np.diff(block_bounds))
            for language_idx, lengths in enumerate(self._code_lengths(grams)):
                totals[text_indices, language_idx] += np.add.reduceat(
                    lengths, block_bounds[text_indices]
                )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * totals.shape[1]
        return pa.ListArray.from_arrays(offsets, totals.ravel() / _UNITS_PER_BIT)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of `documents` (`doc_id`, `text`), based only on its full text.

    A text that is null or contains no letters is labelled `und` with a score of 0, as is every text if the
    model has no languages. Ties are broken by language name. Every input row produces a result, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.

    Returns:
        `doc_id`; `lang_pred`; `score`, that language's posterior probability under a uniform prior;
        and `bits`, the text's code length in each language.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    scored = documents.select(
        "doc_id",
        col("text").rlike(r"\p{L}").alias("has_letter"),
        map_binary(
            "text",
            lambda: _CodeLengthScorer(model_bc.value),
            "array<double>",
            _BLOCK_BYTES * 4,
        ).alias("bits"),
    )
    languages = lit(list(model.trees)).cast("array<string>")
    min_bits = array_min("bits")
    is_identifiable = col("has_letter") & lit(bool(model.trees))
    normaliser = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2, min_bits - bits)
    )
    best_language = get(languages, (array_position("bits", min_bits) - 1).cast("int"))
    return scored.select(
        "doc_id",
        when(is_identifiable, best_language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_identifiable, 1 / normaliser).otherwise(0.0).alias("score"),
        map_from_arrays(languages, "bits").alias("bits"),
    )
