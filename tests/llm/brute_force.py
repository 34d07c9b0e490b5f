"""Brute-force reference implementations of the corpus operators: too slow for real data, but easy to verify."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import groupby

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from coldshelf.llm.bpe import WORD_PATTERN
from coldshelf.llm.queries import BPE_RANKS_FILE, PACKING_TOKENIZER_FILE
from coldshelf.llm.tokens import resolve_tokenizer_path

Span = tuple[str, int, int]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_next_bytes(texts: Iterable[str], order: int) -> dict[bytes, Counter]:
    """Count how often each byte follows each context."""
    counts = defaultdict(Counter)
    for data in map(str.encode, texts):
        for pos, byte in enumerate(data):
            for context_len in range(min(order, pos) + 1):
                counts[data[pos - context_len : pos]][byte] += 1
    return dict(counts)


def code_length(counts: Mapping[bytes, Counter], text: str | None, order: int) -> float:
    """Return the code length of a text in bits, using PPM escape method C with exclusion."""
    data, bits = (text or "").encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for context_len in range(min(order, pos), -1, -1):
            if byte_counts := counts.get(data[pos - context_len : pos]):
                total = len(byte_counts) + sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                )
                bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
                if byte in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def repeats(
    texts: Sequence[str | None], min_bytes: int
) -> list[tuple[tuple[tuple[int, int], ...], bytes]]:
    """Return each text's maximal duplicated spans and the bytes that remain after removing them."""
    encoded_texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[pos : pos + min_bytes]
        for data in encoded_texts
        for pos in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - min_bytes + 1):
            if ngram_counts[data[pos : pos + min_bytes]] > 1:
                duplicate_mask[pos : pos + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def _find_spans(
    text: str | None, patterns: Mapping[str, tuple[str, Callable[[re.Match], bool]]]
) -> list[Span]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    )
    return sorted(spans, key=lambda span: span[1])


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def personal_data(text: str | None) -> list[Span]:
    return _find_spans(text, PII_PATTERNS)


def secrets(text: str | None) -> list[Span]:
    return _find_spans(text, SECRET_PATTERNS)


def exact_knn(
    vectors: Mapping[int, Sequence[float]], queries: Iterable[int], k: int
) -> dict[tuple, float]:
    """Return each query's cosine similarity to its k nearest neighbours, keyed by `(query_id, rank, vec_id)`."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    results = {}
    for query_id in queries:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        neighbours = [
            row for row in np.lexsort((ids, -scores.round(12))) if ids[row] != query_id
        ]
        results |= {
            (query_id, rank, int(ids[row])): scores[row]
            for rank, row in enumerate(neighbours[:k], 1)
        }
    return results


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(words[pos : pos + shingle_words]), 42)
        for pos in shingle_starts
    )
    bit_counts = (
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit
        for bit, count in enumerate(bit_counts)
        if 2 * count > len(shingle_starts)
    )


def components(
    nodes: Iterable[int], has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    unvisited, results = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        results.append(set(component))
    return results


def near_duplicates(documents: Sequence[tuple], max_distance: int = 4) -> Counter:
    """Return the ID, unsigned fingerprint and component ID of each `(doc_id, text, ...)` tuple, as a multiset."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in documents]
    results = Counter()
    for component in components(
        {value for _, value in fingerprints},
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    ):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        results.update((*member, min_doc_id) for member in members)
    return results


def compute_text_stats(text: str | None) -> dict[str, int | bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def multilingual_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, resolve_tokenizer_path(BPE_RANKS_FILE).read_bytes().splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@cache
def _load_word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER_FILE)))


def encode_words(text: str | None) -> list[int]:
    return _load_word_tokenizer().encode(text or "", add_special_tokens=False).ids


def validated_sequence_lengths(chunks: Iterable, max_seq_len: int) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and chunk offsets are contiguous."""
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    lengths = []
    for sequence_id, sequence_chunks in groupby(
        sorted_chunks, lambda chunk: chunk.sequence_id
    ):
        assert sequence_id == len(lengths)
        lengths.append(0)
        for chunk in sequence_chunks:
            assert (
                chunk.offset == lengths[-1]
                and 0 < chunk.length <= max_seq_len - chunk.offset
            )
            lengths[-1] += chunk.length
    return lengths
