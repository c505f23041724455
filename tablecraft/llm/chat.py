"""Chat templating and loss masking for training data, using only DataFrame operations."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tablecraft.errors import SettingError
from tablecraft.llm.corpus import bind, text_or_empty
from tablecraft.llm.reply_trees import select_best_branches


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, the role, ``separator``, the text and ``end``.

    These three delimiters and the tokenizer's other ``reserved`` strings are control strings.
    Inside a role or text, each is escaped with a backslash after its first character, and
    backslashes are doubled. This prevents a message from injecting a turn and lets every message
    round-trip exactly.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.control_strings):
            raise SettingError(
                "A control string needs two characters and cannot hold a backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The strings that must not appear unescaped in a role or text."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape the control strings and backslashes in ``text``."""
        control_pattern = "|".join(map(re.escape, self.control_strings))
        return regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into one ``role`` and ``text`` struct per turn."""

        def parse_turn(formatted_turn: Column) -> Column:
            parts = split(
                substr(formatted_turn, lit(len(self.start) + 1)),
                re.escape(self.separator),
            )
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and joined without a separator."""

        def extract_spans(text_bytes: Column) -> Column:
            return transform(
                loss_spans,
                lambda span: substring(
                    text_bytes, span["start"] + 1, span["length"]
                ).cast("string"),
            )

        return self.unescape(
            array_join(bind(formatted.cast("binary"), extract_spans), "")
        )


def format_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Return one formatted row per reply tree branch chosen by ``select_best_branches``.

    The output has ``conv_id``, ``branch``, ``score``, the ``formatted`` text, and ``loss_spans``:
    the ``start`` and ``length`` in UTF-8 bytes of each message text from a trained role. A null
    role or text is treated as empty. Each branch becomes a single value, so it must stay under
    Spark's 2 GB limit.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    header = concat(lit(template.start), template.escape(role), lit(template.separator))
    turn_window = Window.partitionBy("conv_id", "branch").orderBy("turn")
    text_end = F.sum(octet_length("marked")).over(turn_window) - len(
        template.end.encode()
    )
    text_length = octet_length("body")
    span = struct(
        (text_end - text_length).cast("int").alias("start"), text_length.alias("length")
    )
    sorted_turns = sort_array(collect_list(struct("turn", "marked")))
    return (
        select_best_branches(messages_df, branches)
        .withColumn("body", template.escape(text_or_empty()))
        .withColumn("marked", concat(header, "body", lit(template.end)))
        .withColumn("span", when(role.isin(*template.trained_roles), span))
        .groupBy("conv_id", "branch", "score")
        .agg(
            array_join(sorted_turns["marked"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Each message's parent is the previous message. All rows are kept, including duplicates. Null
    turns sort last, and ties are broken by role, then by text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", text_or_empty()
    )
    return turns_df.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    ).withColumns({"parent_id": expr("nullif(message_id - 1, 0)"), "score": lit(0.0)})
