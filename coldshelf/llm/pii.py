"""Finding and redacting personal data, with Spark's built-in functions alone.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words
nearby raise or lower their score. Every row is handled where it is read: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from coldshelf.llm.arrays import let, running_sums
from coldshelf.llm.spans import redact_spans
from coldshelf.llm.tables import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2

_SPAN_SCHEMA = "struct<start:long, listed_at:int, end:long, kind:string, score:double>"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9A-Z]"), 0)


def passes_luhn(digits: Column) -> Column:
    """Check that the digit sum is a multiple of 10 after doubling every second digit from the right."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(_extract_alphanumerics(reverse(digits)), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN checksum (ISO 13616).

    With the first four characters moved to the end and A-Z mapped to 10-35, the value mod 97 must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(_extract_alphanumerics(rotated), lit(0), update_remainder) == 1


def _is_valid_card_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(12, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_valid_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Attributes:
        pattern: Proposes leftmost, non-overlapping spans. One that fails is dropped, not tried shorter.
        score: That of a confirmed span without telling words nearby.
        confirm: The validator, from the matched text to a condition.
        supporting, doubting: Words that add `SUPPORT` or take off `DOUBT`. They are looked for within
            `CONTEXT_CHARS` on both sides, up to the next proposal of this kind.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()


_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "telefon",
    "téléphone",
    "teléfono",
    "mobile",
    "fax",
    "call",
)
_REFERENCE_NUMBER_CONTEXT_WORDS = ("order", "invoice", "serial", "tracking", "isbn")
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
)

# Countries whose IBANs end in a full group of four, keyed by IBAN length. Only the length identifies the end.
_FULL_GROUP_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_GROUP = r"(?:\x20?[A-Z0-9]{4})"
_IBAN_BODIES = (
    *(
        rf"(?<=(?:{countries})..){_IBAN_GROUP}{{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBAN_COUNTRIES.items()
    ),
    rf"{_IBAN_GROUP}{{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?",
)

# The lookbehinds and possessive quantifiers do not change the matches. They keep Java's regex engine
# linear and prevent stack overflows on long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        supporting=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        _is_valid_ipv4,
        supporting=("ip", "address", "host", "client", "login"),
        doubting=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        _is_valid_card_number,
        supporting=_CARD_CONTEXT_WORDS,
        doubting=_REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"[A-Z](?<![A-Za-z0-9]{{2}})[A-Z][0-9]{{2}}(?:{'|'.join(_IBAN_BODIES)})\b",
        0.85,
        passes_mod_97,
        supporting=("iban", "bank", "account", "konto", "compte", "cuenta"),
    ),
    # A card number followed by its expiry date, which `card` would match as a single longer number.
    Recognizer(
        "grouped_card",
        r"[2-6](?<![0-9]{2}|[0-9][\x20-].)[0-9]{3}(?:[\x20-]?[0-9]{4}){3}(?=\x20[0-9])",
        0.3,
        _is_valid_card_number,
        supporting=_CARD_CONTEXT_WORDS,
        doubting=_REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        supporting=("ssn", "social security", "taxpayer"),
        doubting=_REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(]|[0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
        0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context_chars = lit(CONTEXT_CHARS)
    context = concat_ws(" ", right(before, context_chars), left(after, context_chars))
    score = lit(recognizer.score)
    for words, delta in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if words:
            pattern = "|".join(rf"\Q{word}\E" for word in words)
            score += when(
                context.rlike(rf"(?iu)(?<!\p{{L}})(?:{pattern})(?!\p{{L}})"), delta
            ).otherwise(0)
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _find_validated_spans(
    text: Column, recognizer: Recognizer, recognizer_index: int
) -> Column:
    """Return scored spans for the matches that pass the recognizer's validator.

    Spark returns the matches and the gaps around them, so offsets are derived from their cumulative lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score_with_context(recognizer, gaps[i], gaps[i + 1])
            fields = struct(
                end - F.length(matches[i]),
                lit(recognizer_index),
                end,
                lit(recognizer.kind),
                score,
            )
            return when(recognizer.confirm(matches[i]), fields.cast(_SPAN_SCHEMA))

        end_offsets = running_sums(
            transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return array_compact(transform(end_offsets, build_span))

    def locate_matches(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans scoring at least `min_score`, as an array of (`kind`, `start`, `end`, `score`) structs."""
    spans = concat(
        *(
            _find_validated_spans(text_or_empty(text), rec, i)
            for i, rec in enumerate(recognizers)
        )
    )
    return transform(
        sort_array(F.filter(spans, lambda span: span.score >= min_score)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the `spans` from `pii_spans` for each row of `documents` (`doc_id`, `text`).

    Offsets are in code points and end-exclusive. Recognizers run independently, so spans may overlap.
    Spans are sorted by start, with ties broken by recognizer order. Null text is treated as empty, and
    text is never truncated. Every row produces a result, including duplicates and null ids. Other
    columns are ignored. Empty input returns no rows.
    """
    return documents.select(
        "doc_id", pii_spans("text", recognizers, min_score).alias("spans")
    )


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`. Null text stays null."""
    return documents.withColumn(
        "text", redact_spans(col("text"), pii_spans("text", recognizers, min_score))
    )
