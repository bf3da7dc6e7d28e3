"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <s><|user|>
    first text<|+|>next text of the same role</s>
    <|assistant|>
    answer</s>

A control token inside a message is escaped with a backslash after its first character, as in
``<\\/s>``, and an already escaped token gets one more. This prevents turn injection, leaves other
text unchanged, and lets :func:`parse_turns` recover every row exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from eralens.llm.expressions import let, prefix_scan

START = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
SAME_ROLE = "<|+|>"
END = "</s>\n"

# Matches the first character of a control token, escaped or not. Covers the tokens above and the
# [INST] markers used by other chat templates and their tokenizers.
_CONTROL_PREFIX_PATTERN = r"(<(?=\\*+(?:/?s>|\|))|\[(?=\\*+/?INST\]))"


def escape_control_tokens(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return regexp_replace(text, _CONTROL_PREFIX_PATTERN, r"$1\\")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse :func:`escape_control_tokens`."""
    return regexp_replace(text, _CONTROL_PREFIX_PATTERN + r"\\", "$1")


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", turns_per_segment: int = 1024
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows, merging adjacent same-role turns.

    Returns ``conv_id``, ``segment``, ``text`` and ``loss_mask``, which holds the code point spans
    of the ``trained_role`` messages. Each segment is a self-contained text covering
    ``turns_per_segment`` consecutive turn numbers, so long conversations are distributed across
    tasks. Most conversations fit in segment 0.

    Null texts and roles become empty strings, and roles are URL-encoded. Null turns come last, in a
    null segment. Ties on turn number are broken by role and text, and duplicates are kept. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input yields
    no rows.
    """
    turn_number = col("turn").cast("long")
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in ("role", "text")
    )
    segment = call_function("div", turn_number, lit(turns_per_segment))
    sorted_turns = sort_array(collect_list("turn"))
    return (
        turns_df.select(
            "conv_id",
            segment.alias("segment"),
            struct(turn_number, role, text).alias("turn"),
        )
        .groupBy("conv_id", "segment")
        .agg(
            let(
                _pieces(_group_consecutive_turns(sorted_turns), trained_role),
                _build_text_and_loss_mask,
            ).alias("formatted")
        )
        .select("conv_id", "segment", inline(array("formatted")))
    )


def _group_consecutive_turns(turns: Column) -> Column:
    """Group consecutive turns with the same role into ``(role, texts)`` blocks."""

    def make_block(role: Column, texts: Column) -> Column:
        return array(struct(role.alias("role"), texts.alias("texts")))

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = make_block(
            turn["role"], array_append(last_block["texts"], turn["text"])
        )
        merged = concat(F.slice(blocks, 1, size(blocks) - 1), extended_block)
        with_new_block = concat(blocks, make_block(turn["role"], array(turn["text"])))
        return when(last_block["role"] == turn["role"], merged).otherwise(
            with_new_block
        )

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _pieces(blocks: Column, trained_role: str) -> Column:
    """Return each turn's template prefix, escaped text, and whether it contributes to the loss."""

    def format_block(block: Column, block_index: Column) -> Column:
        delimiter = when(block_index == 0, START).otherwise(END)
        header = concat(
            delimiter, lit(ROLE_OPEN), url_encode(block["role"]), lit(ROLE_CLOSE)
        )
        return transform(
            block["texts"],
            lambda text, text_index: struct(
                when(text_index == 0, header).otherwise(SAME_ROLE).alias("lead"),
                escape_control_tokens(text).alias("text"),
                (block["role"] == trained_role).alias("trained"),
            ),
        )

    return flatten(transform(blocks, format_block))


def _build_text_and_loss_mask(pieces: Column) -> Column:
    def build_loss_span(piece: Column, end: Column) -> Column:
        bounds = (end - length(piece["text"])).alias("start"), end.alias("end")
        return when(piece["trained"], struct(*bounds))

    rendered_turns = transform(
        pieces, lambda piece: concat(piece["lead"], piece["text"])
    )
    end_offsets = prefix_scan(transform(rendered_turns, lambda text: length(text)))
    return struct(
        concat(array_join(rendered_turns, ""), lit(END)).alias("text"),
        array_compact(zip_with(pieces, end_offsets, build_loss_span)).alias(
            "loss_mask"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each original turn, in order."""

    def split_literal(text: Column, delimiter: str, limit: int = -1) -> Column:
        return split(text, rf"\Q{delimiter}\E", limit)

    def parse_block(header_and_body: Column) -> Column:
        role = url_decode(substr(header_and_body[0], lit(len(ROLE_OPEN) + 1)))
        return transform(
            split_literal(header_and_body[1], SAME_ROLE),
            lambda text: struct(
                role.alias("role"), unescape_control_tokens(text).alias("text")
            ),
        )

    content = substring(
        formatted, len(START) + 1, length(formatted) - len(START) - len(END)
    )
    blocks = transform(
        split_literal(content, END), lambda block: split_literal(block, ROLE_CLOSE, 2)
    )
    return flatten(transform(blocks, parse_block))


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the loss mask's spans, and concatenate them without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape_control_tokens(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_mask, extract_span), "")
