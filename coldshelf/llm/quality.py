"""Quality rules whose thresholds adapt to each language and source, with built-in functions alone.

What is normal differs: German words are long, and a forum uses more symbols than a newspaper. So each
measure is sketched per language and source, and a document is rejected if it lies beyond its own
group's outer fences (Tukey, 1977). Unlike a cut at a percentile, fences reject nothing in a clean group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coldshelf.llm import sketch
from coldshelf.llm.arrays import let
from coldshelf.llm.tables import WORD_PATTERN, stored, text_or_empty
from coldshelf.operators.joins import join_lookup

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A measure, as SQL over the fields of `text_counts`, that must not be an outlier in its group.

    Attributes:
        least_spread: Stands in for a smaller interquartile range. Most texts have no symbol at all,
            and a group may be mostly copies; one symbol must not make a text an outlier there.
        both_sides: Whether a low value is a fault as well.
    """

    name: str
    measure: str
    least_spread: float
    both_sides: bool = False


@dataclass(frozen=True)
class QualityPolicy:
    """What is asked of a document.

    Attributes:
        by: The columns of a group. One with fewer than `min_group` documents goes by the merged
            sketches of the group without the last column, and so on up to the whole corpus.
        fence: How many interquartile ranges beyond a quartile a measure may lie.
        min_words, max_repeat_percent: The base rules, which are the same for all. Documents that fail
            them are rejected outright and have no say in the thresholds.
    """

    rules: Sequence[Rule] = (
        Rule("word_length", "word_chars / n_words", 1.0, both_sides=True),
        Rule("symbols", "n_symbols / n_words", 0.05),
        Rule("repeated_lines", "n_dup_lines / n_lines", 0.12),
        Rule("capitals", "n_capitals / word_chars", 0.1),
        Rule("non_letters", "n_non_letters / word_chars", 0.12),
    )
    by: Sequence[str] = ("lang", "source")
    min_group: int = 30
    fence: float = 3.0
    min_words: int = 10
    max_repeat_percent: int = 20


def _count_words_in_duplicate_ngrams(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Hashes clear most texts without a sort."""
    firsts = sequence(lit(1), F.size(words) - WINDOW_WORDS + 1)

    def has_equal(hashes: Column) -> Column:
        windows = transform(
            firsts, lambda first: xxhash64(F.slice(hashes, first, lit(WINDOW_WORDS)))
        )
        return F.size(array_distinct(windows)) <= F.size(words) - WINDOW_WORDS

    def window(first: Column) -> Column:
        text = concat_ws(" ", F.slice(words, first, lit(WINDOW_WORDS)))
        return struct(text.alias("text"), first.alias("first"))

    def repeated(ordered: Column) -> Column:
        def has_twin(item: Column, i: Column) -> Column:
            return (item.text == get(ordered, i - 1).text) | (
                item.text == get(ordered, i + 1).text
            )

        return sort_array(F.filter(ordered, has_twin)["first"])

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts, lambda at, i: least(at - get(starts, i - 1), lit(WINDOW_WORDS))
        )
        return aggregate(new_words, lit(0), lambda total, count: total + count)

    exact = let(let(sort_array(transform(firsts, window)), repeated), covered)
    suspect = let(transform(words, lambda word: xxhash64(word)), has_equal)
    return when(F.size(words) <= WINDOW_WORDS, 0).when(suspect, exact).otherwise(0)


def text_counts(text: Column | str) -> Column:
    """A struct of counts. Words are split at ASCII white space, and a null text has none.

    `n_words`; `word_chars`, the code points in words; `n_symbols`, `n_capitals` and `n_non_letters` among
    those; `n_lines` that have a word; `n_dup_lines`, those of them that equal an earlier one; and
    `n_repeat_words`, the words in five-word windows that occur twice or more, the first time included.
    """
    text = text_or_empty(text)

    def counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_duplicate_ngrams(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(words, lambda words: let(lines, lambda lines: counts(words, lines)))


def _compute_metrics(documents: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Each document as a struct `row`, with its `group` and its counts."""
    group = array(*(col(name).cast("string") for name in policy.by)).cast(
        "array<string>"
    )
    counted = documents.select(
        struct("*").alias("row"),
        group.alias("group"),
        inline(array(text_counts("text"))),
    )
    repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (col("n_words") < max(policy.min_words, 1)) | repetitive
    )


def _compute_thresholds(measured: DataFrame, policy: QualityPolicy) -> DataFrame:
    """For each `group`, `limits`: a map from a rule's name to its `low` and `high` fence."""
    measures = (
        struct(
            lit(rule.name).alias("rule"),
            expr(rule.measure).cast("double").alias("value"),
        )
        for rule in policy.rules
    )
    values = measured.filter("NOT base_failed").select(
        "group", inline(array(*measures))
    )
    own = stored(sketch.sketches(values, "value", ["group", "rule"]))

    pools = explode(
        array(*(F.slice("group", 1, size) for size in range(len(policy.by) + 1)))
    )
    pooled = sketch.merged(own.withColumn("pool", pools), ["pool", "rule"])
    quartiles = sketch.quantiles(
        pooled, ["pool", "rule"], {"lower": 0.25, "upper": 0.75}
    )
    least_spreads = map_from_arrays(
        lit([rule.name for rule in policy.rules]),
        lit([rule.least_spread for rule in policy.rules]),
    )
    reach = policy.fence * greatest(
        col("upper") - col("lower"), least_spreads[col("rule")]
    )
    fences = struct(
        (col("lower") - reach).alias("low"), (col("upper") + reach).alias("high")
    )
    trusted = (
        quartiles.filter((col("n") >= policy.min_group) | (F.size("pool") == 0))
        .groupBy("pool")
        .agg(map_from_entries(collect_list(struct("rule", fences))).alias("limits"))
    )
    choices = (
        own.select("group").distinct().withColumn("pool", pools).join(trusted, "pool")
    )
    return stored(
        choices.groupBy("group").agg(max_by("limits", F.size("pool")).alias("limits"))
    )


def _apply_quality_rules(measured: DataFrame, policy: QualityPolicy) -> DataFrame:
    def if_broken(rule: Rule) -> Column:
        value = expr(rule.measure)
        limits = col("limits")[rule.name]
        return when(
            (value > limits.high) | (lit(rule.both_sides) & (value < limits.low)),
            rule.name,
        )

    broken = array_compact(array(*map(if_broken, policy.rules)))
    return (
        join_lookup(measured, _compute_thresholds(measured, policy), ["group"], "left")
        .withColumn("broken_rules", when(col("base_failed"), array()).otherwise(broken))
        .withColumn("kept", ~col("base_failed") & (F.size("broken_rules") == 0))
    )


def evaluate_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """The verdict on each row of `documents` (`doc_id`, `text` and the policy's `by` columns).

    A null or empty text has no words and fails the base rules; a text of any length is measured whole.
    A null language or source is a group like any other. A measure that ties with its fence passes. Every
    row counts and gets a verdict, be its id null or the row a repeat. Other columns are ignored; no rows
    give no rows.

    Returns:
        `doc_id`; the fields of `text_counts`; `base_failed`; the `limits` that applied; the names of the
        `broken_rules`, none if the base rules failed; and `kept`.
    """
    measured = stored(
        _compute_metrics(documents, policy).select("row.doc_id", "*").drop("row")
    )
    return _apply_quality_rules(measured, policy).drop("group")


def filter_by_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """The rows of `documents` that `judge_quality` keeps, with all their columns.

    Rows are stored beside their counts, so that only the thresholds are joined, and no text is shuffled.
    """
    return (
        _apply_quality_rules(stored(_compute_metrics(documents, policy)), policy)
        .filter("kept")
        .select("row.*")
    )
