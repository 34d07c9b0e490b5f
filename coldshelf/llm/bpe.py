"""Byte-level BPE encoding and decoding that matches the output of tiktoken.

Merges are vectorised across words. Each task deduplicates the words in a large block of the corpus,
indexes the positions of every mergeable token pair, and applies the merges in rank order. Each
merge visits only its own occurrences and indexes the new pairs formed with adjacent tokens.
Blocks are independent, so there is no shuffle and memory use does not grow with the corpus.

Token ids are packed as little-endian unsigned 32-bit integers, the format data loaders memory-map.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from coldshelf.llm.batches import (
    flatten_binary,
    map_binary,
    offsets_in_runs,
    run_starts,
    concat_by_indices,
    unflatten_binary,
)

# Pre-tokenisation pattern that splits text into words for the GPT-2 family of vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 12 << 20
_NONE = -1


class Vocabulary:
    """A BPE vocabulary where a token's rank is its id. Two tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int], word_pattern: str = WORD_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.word_pattern = word_pattern
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        sentinel = (np.iinfo(np.int64).max, _NONE)
        self._pairs, self._merged = np.array([*sorted(merges), sentinel]).T.copy()

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, word_pattern: str = WORD_PATTERN
    ) -> Vocabulary:
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            word_pattern,
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot merge."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], _NONE
        ).astype(np.int32)


class _MergeReplay:
    """BPE merge state: a doubly linked list of all words' tokens and an index from merge rank to positions."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self._bounds = flatten_binary(words)
        self._vocabulary = vocabulary
        # Both ends of every word link to a shared sentinel node that holds no token.
        sentinel = len(data)
        self._tokens = np.append(vocabulary.of_byte[data], np.int32(_NONE))
        self._before = np.arange(-1, sentinel, dtype=np.int32)
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before[self._bounds[:-1]] = self._after[self._bounds[1:] - 1] = (
            self._after[sentinel]
        ) = sentinel
        self._due = np.full(sentinel + 1, _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

        # A word already in the vocabulary maps directly to its token, even if merges would not produce it.
        token_ids = pc.index_in(words, vocabulary.tokens).fill_null(_NONE).to_numpy()
        self._tokens[:sentinel][
            np.repeat(token_ids != _NONE, np.diff(self._bounds))
        ] = _NONE
        self._tokens[self._bounds[:-1][token_ids != _NONE]] = token_ids[
            token_ids != _NONE
        ]
        for positions in np.array_split(
            np.arange(sentinel, dtype=np.int32), sentinel // (1 << 19) + 1
        ):
            self._file(positions)

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`. Earlier entries for those positions become stale."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._due[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        ranks, positions = ranks[order], positions[order]
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._index:
                heapq.heappush(self._ranks, rank)
            self._index.setdefault(rank, []).append(positions[start:end])

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Filter sorted `positions` to those that a left-to-right pass would merge next.

        In a run of overlapping pairs, every second pair is skipped. If a merge creates a pair with a
        lower rank, that pair takes priority and the remaining merges in the word are deferred.
        """
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        if overlaps.any():
            positions = positions[
                offsets_in_runs(
                    np.diff(np.flatnonzero(~overlaps), append=len(positions))
                )
                % 2
                == 0
            ]
        successors = self._after[self._after[positions]]
        left = self._tokens[self._before[positions]]
        left[1:][successors[:-1] == positions[1:]] = rank
        new_ranks = self._vocabulary.merged(left, rank), self._vocabulary.merged(
            rank, self._tokens[successors]
        )
        creates_lower_rank = (
            np.minimum(*(ranks.view(np.uint32) for ranks in new_ranks)) < rank
        )
        if not creates_lower_rank.any():
            return positions
        word_starts = self._bounds[
            np.searchsorted(self._bounds, positions, "right") - 1
        ]
        last_lower_rank_pos = np.maximum.accumulate(
            np.where(creates_lower_rank, positions, _NONE)
        )
        return positions[np.append(_NONE, last_lower_rank_pos[:-1]) < word_starts]

    def _apply(self, rank: int, positions: np.ndarray) -> None:
        left_pos = self._ready(rank, positions)
        right_pos = self._after[left_pos]
        successors = self._after[right_pos]
        self._tokens[left_pos], self._tokens[right_pos] = rank, _NONE
        self._due[left_pos] = self._due[right_pos] = _NONE
        self._after[left_pos], self._before[successors] = successors, left_pos
        self._file(
            np.concatenate(
                [
                    self._before[left_pos],
                    left_pos,
                    positions[self._due[positions] == rank],
                ]
            )
        )

    def run(self) -> pa.Array:
        """Apply all merges and return the token ids of each word."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._due[positions] == rank])
            if len(positions):
                self._apply(rank, positions[run_starts(positions)])
        remaining = np.flatnonzero(self._tokens != _NONE)
        return unflatten_binary(
            self._tokens[remaining].astype("<u4"),
            4 * np.searchsorted(remaining, self._bounds),
        )


def _encode_block(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    split_words = regex.compile(vocabulary.word_pattern).findall
    word_to_id = defaultdict(count().__next__)
    word_ids = [
        np.fromiter(
            map(
                word_to_id.__getitem__,
                split_words(text.as_py().decode(errors="replace")),
            ),
            np.int32,
        )
        for text in texts
    ]
    words = pa.array(list(word_to_id), pa.string()).cast(pa.binary())
    word_to_id.clear()
    offsets = np.cumsum([0, *map(len, word_ids)])
    return concat_by_indices(
        _MergeReplay(vocabulary, words).run(), np.concatenate(word_ids), offsets
    )


def _decode_block(vocabulary: Vocabulary, encoded: pa.Array) -> pa.Array:
    data, offsets = flatten_binary(encoded)
    if (offsets % 4).any():
        raise ValueError("token ids take four bytes each")
    token_ids = data.view("<u4")
    in_vocabulary = np.append(vocabulary.tokens.is_valid(), False)
    if not in_vocabulary.take(token_ids, mode="clip").all():
        raise ValueError("an id is not in the vocabulary")
    return concat_by_indices(vocabulary.tokens, token_ids, offsets // 4)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Special token strings are treated as ordinary text.

    Null or empty text yields no ids, and long text is never truncated. When pairs tie in rank, the
    leftmost merges first. Invalid UTF-8 is replaced with U+FFFD. The result depends only on the input
    value, so duplicate rows, other columns and empty tables need no special handling.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    return map_binary(
        text,
        lambda: partial(_encode_block, broadcast_vocab.value),
        "binary",
        _BLOCK_BYTES,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, treating null as empty. Out-of-vocabulary ids raise an error."""
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    return map_binary(
        token_ids, lambda: partial(_decode_block, broadcast_vocab.value), "binary"
    )
