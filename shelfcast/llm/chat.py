"""Format conversations as training text with a loss mask, using only Spark expressions."""

import re
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import (
    extract_spans,
    indices,
    let,
    null_to_empty,
    prefix_scan,
    span,
)
from shelfcast.llm.keys import look_up
from shelfcast.operators.ordering import with_row_numbers_by_range
from shelfcast.sources.scratch import materialize


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _split(text: Column, delimiter: str, limit: int = -1) -> Column:
    return F.split(text, re.escape(delimiter), limit)


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens that delimit a block of consecutive turns with the same role.

    A block is ``start``, the role, ``body``, the texts joined by ``between``, and ``end``.
    Within roles and texts, ``&`` and the first character of each delimiter or ``reserved`` token
    are escaped as numeric HTML entities. This prevents text from injecting a turn and is lossless.
    """

    start: str = "<|start|>"
    body: str = "<|message|>"
    between: str = "<|continue|>"
    end: str = "<|end|>"
    # Special tokens of widely used tokenizers.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        other_chars = set("&#;0123456789").union(
            *(token[1:] for token in self._controls)
        )
        if "" in first_chars or first_chars & other_chars:
            raise ValueError(
                "Control strings must start with a character found nowhere else."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.between, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape ampersands and all special tokens in the text."""
        for token in ("&", *self._controls):
            text = F.replace(
                text, F.lit(token), F.lit(_to_html_entity(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for character in [*sorted({token[0] for token in self._controls}), "&"]:
            text = F.replace(text, F.lit(_to_html_entity(character)), F.lit(character))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its ``(role, text)`` structs."""

        def parse_block(parts: Column) -> Column:
            role = self.unescape(F.substr(parts[0], F.lit(len(self.start) + 1)))
            return F.transform(
                _split(parts[1], self.between),
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = F.array_remove(_split(formatted, self.end), "")
        return F.flatten(
            F.transform(blocks, lambda b: let(_split(b, self.body, 2), parse_block))
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape each span of the formatted text."""
        return F.transform(
            extract_spans(formatted, spans), lambda text: self.unescape(text)
        )


def merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def collect_block_starts(starts: Column, index: Column) -> Column:
        is_same_role = F.get(turns, index - 1)["role"].eqNullSafe(turns[index]["role"])
        return F.when(is_same_role, starts).otherwise(F.array_append(starts, index))

    def build_block(start: Column, next_start: Column) -> Column:
        block_turns = F.slice(
            turns, start + 1, F.coalesce(next_start, F.size(turns)) - start
        )
        return F.struct(
            turns[start]["role"].alias("role"), block_turns["text"].alias("texts")
        )

    return F.aggregate(
        indices(F.size(turns)),
        F.array().cast("array<int>"),
        collect_block_starts,
        lambda starts: F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), build_block
        ),
    )


def _build_turn_layout(
    blocks: Column, template: ChatTemplate, loss_role: str
) -> Column:
    """Build per-turn structs: prefix ``before``, ``text``, suffix ``after`` and a loss flag.

    The flag, ``learned``, is true for turns whose role is ``loss_role``.
    """

    def build_turn(block: Column, text: Column, index: Column) -> Column:
        header = F.concat(
            F.lit(template.start), template.escape(block["role"]), F.lit(template.body)
        )
        is_last = index == F.size(block["texts"]) - 1
        return F.struct(
            F.when(index == 0, header).otherwise(template.between).alias("before"),
            template.escape(text).alias("text"),
            F.when(is_last, template.end).otherwise("").alias("after"),
            (block["role"] == loss_role).alias("learned"),
        )

    def expand_block(block: Column) -> Column:
        return F.transform(
            block["texts"], lambda text, index: build_turn(block, text, index)
        )

    return F.flatten(F.transform(blocks, expand_block))


def _render(laid_out: Column) -> Column:
    def get_loss_span(turn: Column, end: Column) -> Column:
        text_end = end - F.length(turn["after"])
        return F.when(
            turn["learned"], span(text_end - F.length(turn["text"]), text_end)
        )

    def build_example(rendered_turns: Column) -> Column:
        ends = prefix_scan(
            F.transform(rendered_turns, lambda text: F.length(text)), add
        )
        spans = F.array_compact(F.zip_with(laid_out, ends, get_loss_span))
        return F.struct(
            F.array_join(rendered_turns, "").alias("formatted"),
            spans.alias("loss_spans"),
        )

    rendered_turns = F.transform(
        laid_out, lambda t: F.concat(t["before"], t["text"], t["after"])
    )
    return let(rendered_turns, build_example)


def _with_segments(entries: DataFrame, segment_turns: int) -> DataFrame:
    """Add ``segment`` and ``n_segments``. Only turns of multi-segment conversations are ranked."""
    n_segments = F.ceil(F.count("*") / segment_turns).alias("n_segments")
    long_convs = materialize(
        entries.groupBy("conv_id").agg(n_segments).filter("n_segments > 1")
    )
    defaults = {"segment": F.lit(0).cast("long"), "n_segments": F.lit(1).cast("long")}
    if long_convs.isEmpty():
        return entries.withColumns(defaults)
    unsplit = look_up(
        entries, long_convs, ["conv_id"], "entry", "left_anti"
    ).withColumns(defaults)
    to_split = look_up(entries, long_convs, ["conv_id"], "entry")
    ranked = with_row_numbers_by_range(to_split, ["conv_id"], ["entry"])
    segment = F.floor((F.col("position") - 1) / segment_turns)
    return unsplit.unionByName(ranked.withColumn("segment", segment).drop("position"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    segment_turns: int = 1024,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training examples.

    Returns ``conv_id``, ``segment``, ``n_segments``, ``formatted`` and ``loss_spans``: the code
    point range of each ``loss_role`` text, excluding delimiters. A conversation yields one row per
    ``segment_turns`` turns, regardless of numbering, so a very long one is never collected in a
    single task; a typical one is just segment 0 of 1.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are preserved, and rows with a null ``conv_id`` form one
    conversation.
    """
    if segment_turns < 1:
        raise ValueError("A segment must hold at least one turn.")
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    entry = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
    example_key = ("conv_id", "segment", "n_segments")
    segments = (
        _with_segments(turns.select("conv_id", entry.alias("entry")), segment_turns)
        .groupBy(*example_key)
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    )
    example = let(
        _build_turn_layout(let(F.col("turns"), merge_turns), template, loss_role),
        _render,
    )
    return segments.select(*example_key, F.inline(F.array(example)))
