"""Detect credentials in text with a single deterministic finite automaton (DFA) for all rules.

The DFA scans every byte once, in reverse, so its state identifies the rules with a match that *starts*
at that position. The scan does not slow down as rules are added and never backtracks. Only the few
match starts are then scanned forwards to find their ends. No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from coldshelf.llm.automaton import SEPARATOR, Automaton
from coldshelf.llm.batches import flatten_binary, map_binary


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret, using leftmost-longest, non-overlapping pattern matches.

    A match is kept only if its `group` (0 for the whole match) has at least `min_bytes` bytes and an
    entropy of at least `min_entropy` bits per byte. A rejected match is not retried from a later offset.
    """

    kind: str
    pattern: str
    min_bytes: int = 0
    min_entropy: float = 0.0
    group: int = 0

    def confirms(self, match: bytes) -> bool:
        value = (
            re.fullmatch(self.pattern.encode(), match)[self.group] or b""
            if self.group
            else match
        )
        if len(value) < self.min_bytes:
            return False
        probabilities = (count / len(value) for count in Counter(value).values())
        return -sum(p * math.log2(p) for p in probabilities) >= self.min_entropy


# Credential assignments, long hexadecimal strings, and the published formats of common keys and tokens.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_bytes=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"((-?[A-Za-z0-9+/=:,\s\\])+-----END [A-Z ]*PRIVATE KEY-----|(\r?\n[A-Za-z0-9+/=]+)*)",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]+", min_bytes=40, min_entropy=3),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=24, min_entropy=3),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=40),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)


class SecretScanner:
    """Compiled rules that map an Arrow array of texts to an array of secret spans per text."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._starts = Automaton.compile(
            [rule.pattern for rule in rules], anywhere=True, backward=True
        )
        self._ends = [Automaton.compile([rule.pattern]) for rule in rules]

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the start offset, rule index and end offset of each confirmed match."""
        states = self._starts.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero(self._starts.accepts.any(axis=1)[states])
        buffer = memoryview(data)
        for rule_idx, (rule, forward_dfa) in enumerate(zip(self._rules, self._ends)):
            transitions = memoryview(forward_dfa.table.ravel())
            accepts = forward_dfa.accepts[:, 0].tolist()
            dead_state = forward_dfa.table[forward_dfa.start, SEPARATOR].item()
            end = 0
            for start in candidate_starts[
                self._starts.accepts[states[candidate_starts], rule_idx]
            ].tolist():
                if start < end:
                    continue
                state, pos = forward_dfa.start, start
                while state != dead_state:
                    state = transitions[state << 8 | buffer[pos]]
                    pos = pos + 1
                    end = pos if accepts[state] else end
                if rule.confirms(bytes(buffer[start:end])):
                    yield start, rule_idx, end

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, bounds = flatten_binary(texts)
        data = np.insert(data, bounds[1:], SEPARATOR)
        bounds = bounds + np.arange(len(bounds))
        starts, rule_indices, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_char_offsets(
            bounds[np.searchsorted(bounds, starts, "right") - 1]
        )
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_indices
        )
        spans = pa.StructArray.from_arrays(
            [
                kinds,
                to_char_offsets(starts) - text_starts,
                to_char_offsets(ends) - text_starts,
            ],
            ["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, bounds).astype(np.int32), spans
        )


def secret_spans(text: Column | str, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return the secrets in `text` as an array of (`kind`, `start`, `end`) structs."""
    scanner = SparkSession.active().sparkContext.broadcast(SecretScanner(rules))
    return map_binary(
        text, lambda: scanner.value, "array<struct<kind:string, start:long, end:long>>"
    )


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan `documents` (`doc_id`, `text`) for secrets, returning `doc_id` and `spans` for `spans.redact_spans`.

    Offsets are in code points, with an exclusive end. Rules match independently and may overlap; spans
    are sorted by start, then by rule order. Null text is treated as empty, and texts are scanned in full
    regardless of length. Every input row produces a result, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    return documents.select("doc_id", secret_spans("text", rules).alias("spans"))
