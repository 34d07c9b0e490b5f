"""Format conversations of typed content parts for training, and parse the formatted text.

A turn is a list of text, image, audio and document parts. A visitor flattens them, in order, into
fragments: text is escaped, and every other part becomes a placeholder with attachment metadata.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    greatest,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from coldshelf.llm.arrays import let, running_sums
from coldshelf.llm.spans import extract_span_texts
from coldshelf.llm.tables import materialize_with_metrics, text_or_empty
from coldshelf.operators.joins import join_lookup
from coldshelf.operators.running import running

PART_SCHEMA = "struct<type:string, text:string, uri:string, width:int, height:int, seconds:double, pages:int>"
SEGMENT_CHARS = 1 << 20

_ATTACHMENT_SCHEMA = "struct<type:string, uri:string, tokens:long>"
_ESCAPE = "␛"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, escaping rules and attachment token costs for formatting conversations.

    A turn is rendered as `<|turn|>`, its role, `<|body|>`, its parts and `<|end|>`. An image is
    rendered as `<|image|>`.

    Attributes:
        reserved: Additional control strings that must never reach the tokenizer unescaped.
        patch_pixels, tokens_per_second, tokens_per_page: Determine how many tokens the model's encoders
            produce for an image, an audio clip and a document, respectively.
    """

    opening: str = "<|"
    closing: str = "|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512

    def __post_init__(self):
        if any(
            len(control) < 2 or _ESCAPE in control
            for control in (self.opening, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no U+241B"
            )

    def marker(self, name: str) -> str:
        return f"{self.opening}{name}{self.closing}"

    def escape(self, text: Column) -> Column:
        """Insert U+241B after the first character of each control string, and double any existing U+241B.

        A partial control string at the end of the text is also escaped, since the next part could complete it.
        """
        patterns = [_ESCAPE]
        for control in (self.opening, *self.reserved):
            truncated = (
                _quote_regex(control[1:end]) + r"\z" for end in range(1, len(control))
            )
            patterns.append(
                f"{_quote_regex(control[0])}(?={'|'.join([_quote_regex(control[1:]), *truncated])})"
            )
        return regexp_replace(text_or_empty(text), "|".join(patterns), f"$0{_ESCAPE}")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, f"{_ESCAPE}({_ESCAPE}?)", "$1")


class PartVisitor(ABC):
    """Builds a column expression by dispatching on a part's type. A null type is treated as text."""

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Handle a document part. Parts of unknown type are also handled here, as files."""

    def __call__(self, part: Column) -> Column:
        return (
            when(coalesce(part.type, lit("text")) == "text", self.text(part))
            .when(part.type == "image", self.image(part))
            .when(part.type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )


def _fragment(
    text: Column, is_trained: Column | bool = False, attachment: Column | None = None
) -> Column:
    attachment_col = lit(attachment).cast(_ATTACHMENT_SCHEMA)
    return struct(
        text.alias("text"),
        lit(is_trained).alias("trained"),
        attachment_col.alias("attachment"),
    )


class _Flattener(PartVisitor):
    def __init__(self, template: ChatTemplate, is_trained: Column):
        self._template = template
        self._trained = is_trained

    def text(self, part: Column) -> Column:
        return _fragment(self._template.escape(part.text), self._trained)

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            ceil(pixels / self._template.patch_pixels)
            for pixels in (part.width, part.height)
        )
        return self._placeholder("image", part, patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio", part, ceil(part.seconds * self._template.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        return self._placeholder(
            "document", part, part.pages.cast("long") * self._template.tokens_per_page
        )

    def _placeholder(self, part_type: str, part: Column, num_tokens: Column) -> Column:
        attachment = struct(lit(part_type), part.uri, greatest(num_tokens, lit(1)))
        return _fragment(lit(self._template.marker(part_type)), attachment=attachment)


def text_parts(text: Column | str) -> Column:
    """Build the parts array for a text-only turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def _flatten_turns(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    role = text_or_empty("role")
    header = concat(
        lit(template.marker("turn")),
        template.escape(role),
        lit(template.marker("body")),
    )
    flattener = _Flattener(template, role == trained_role)
    body = coalesce(transform("parts", flattener), array())
    fragments = concat(
        array(_fragment(header)), body, array(_fragment(lit(template.marker("end"))))
    )
    return turns.select(
        struct("conv_id").alias("key"), "turn", fragments.alias("fragments")
    )


def _assign_segments(turns: DataFrame, segment_chars: int) -> DataFrame:
    """Add a `segment` column, sorting only the rare conversations that exceed `segment_chars`."""
    turn_chars = length(concat_ws("", "fragments.text"))
    sizes = turns.groupBy("key").agg(F.sum(turn_chars).alias("chars"))
    oversized, metrics = materialize_with_metrics(
        sizes.filter(col("chars") > segment_chars).select("key"), n=count("*")
    )
    if not metrics["n"]:
        return turns.withColumn("segment", lit(0).cast("long"))
    with_offsets = running(
        join_lookup(turns, oversized, ["key"], "left_semi"),
        order=["turn", "fragments"],
        by=["key"],
        sums={"before": turn_chars},
        inclusive=False,
    )
    segmented = with_offsets.withColumn(
        "segment", expr(f"before DIV {segment_chars}")
    ).drop("before")
    return segmented.unionByName(
        join_lookup(turns, oversized, ["key"], "left_anti").withColumn(
            "segment", lit(0)
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, and `parts`, an array of `PART_SCHEMA`) as training text.

    A null role, text or parts array is treated as empty, and an attachment of unknown size counts as one
    token. Rows with a null id form one conversation. Null turn numbers sort first, ties are broken by
    formatted text, and duplicate rows are kept. Conversations are never truncated: to bound row and task
    size, turns that start beyond each multiple of `segment_chars` go into a new segment row. Other
    columns are ignored, and empty input produces empty output.

    Returns:
        `conv_id`; `segment`, ascending from 0; `text`; `loss_spans`, the `start` and `end` in code points of
        each text part of the trained role; `attachments`, each placeholder's `start` and `end` with its
        `type`, `uri` and expanded `tokens`; and `attachment_tokens`, the sum of those token counts.
    """
    segments = _assign_segments(
        _flatten_turns(turns, template, trained_role), segment_chars
    )
    sorted_fragments = flatten(
        sort_array(collect_list(struct("turn", "fragments"))).fragments
    )

    def add_offsets(fragments: Column) -> Column:
        def with_span(fragment: Column, end: Column) -> Column:
            return fragment.withField("start", end - length(fragment.text)).withField(
                "end", end
            )

        return zip_with(
            fragments, running_sums(transform(fragments.text, length)), with_span
        )

    def to_span(fragment: Column, *attachment_fields: str) -> Column:
        attachment_cols = (
            fragment.attachment[name].alias(name) for name in attachment_fields
        )
        return struct(
            fragment.start.alias("start"), fragment.end.alias("end"), *attachment_cols
        )

    loss_fragments = F.filter("fragments", lambda fragment: fragment.trained)
    placeholders = F.filter(
        "fragments", lambda fragment: fragment.attachment.isNotNull()
    )
    num_tokens = aggregate(
        placeholders, lit(0).cast("long"), lambda acc, x: acc + x.attachment.tokens
    )
    return (
        segments.groupBy("key", "segment")
        .agg(let(sorted_fragments, add_offsets).alias("fragments"))
        .select(
            "key.conv_id",
            "segment",
            concat_ws("", "fragments.text").alias("text"),
            transform(loss_fragments, lambda x: to_span(x)).alias("loss_spans"),
            transform(
                placeholders, lambda x: to_span(x, "type", "uri", "tokens")
            ).alias("attachments"),
            num_tokens.alias("attachment_tokens"),
        )
    )


def parse_turns(text: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into each turn's unescaped `role` and `text`. Placeholders are left unchanged."""

    def parse_turn(formatted: Column) -> Column:
        content = substring_index(formatted, template.marker("turn"), -1)
        role, body = (
            substring_index(content, template.marker("body"), side) for side in (1, -1)
        )
        return struct(
            template.unescape(role).alias("role"), template.unescape(body).alias("text")
        )

    return transform(
        array_remove(split(text, _quote_regex(template.marker("end"))), ""), parse_turn
    )


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    return concat_ws(
        "", transform(extract_span_texts(text, loss_spans), template.unescape)
    )
