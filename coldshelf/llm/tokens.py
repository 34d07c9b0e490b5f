"""Token ids from a file of the `tokenizers` library, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from coldshelf.llm.batches import (
    map_binary,
    iter_slices,
    concat_by_indices,
    unflatten_binary,
)

ID_BYTES = 4

_SLICE_BYTES = 8 << 20
_CALL_BYTES = 4 << 10
_WORD_CACHE_BYTES = 96 << 20

# A word that is rare in text and short for a tokenizer, to stand between words encoded in one call.
_SEPARATOR = "~"


def resolve_tokenizer_path(name: str, folder: str | os.PathLike | None = None) -> Path:
    """A vocabulary in `folder`, by default the one that the environment names in TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class _Encoder:
    """A tokenizer, and the words that it has encoded in this Python worker."""

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text.as_py()).tobytes() for text in texts.cast("string")],
            pa.binary(),
        )

    def _together(self, words: pa.Array) -> pa.Array:
        """A call costs more than a word, so words go in as one text unless that blurs their bounds."""
        divider = self._encode(_SEPARATOR)
        ids = self._encode(f" {_SEPARATOR} ".join([*words.to_pylist(), ""]))
        ends = np.flatnonzero(np.isin(ids, divider))
        if len(divider) != 1 or len(ends) != len(words):
            return self.one_by_one(words)
        return unflatten_binary(
            np.delete(ids, ends), ID_BYTES * np.append(0, ends - np.arange(len(ends)))
        )

    def by_words(self, texts: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        split = pc.ascii_split_whitespace(texts.cast("string"))
        words = split.flatten().dictionary_encode()
        here = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        numbers = np.full(len(words.dictionary), -1, np.int32)
        numbers[here[here >= 0]] = np.flatnonzero(here >= 0)
        new = words.dictionary.filter(numbers < 0)
        numbers[numbers < 0] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._together, iter_slices(new, _CALL_BYTES))]
        )
        return concat_by_indices(
            self._ids.take(numbers), words.indices, split.offsets.to_numpy()
        )


def token_ids(
    text: Column | str, tokenizer: str | os.PathLike, by_words: bool = False
) -> Column:
    """The ids of a whole text, with no special tokens added; none for a null.

    Args:
        by_words: Encode each distinct word once, which is many times faster. That gives the same ids if
            the tokenizer drops white space and never looks across it, as word-piece tokenizers do.
    """
    encoder = SparkSession.active().sparkContext.broadcast(
        _Encoder(Path(tokenizer).read_text("utf-8"))
    )
    return map_binary(
        make_valid_utf8(text),
        lambda: encoder.value.by_words if by_words else encoder.value.one_by_one,
        "binary",
        _SLICE_BYTES,
    )
