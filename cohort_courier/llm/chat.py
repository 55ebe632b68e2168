"""Format conversations for training, with round-trip validation. Uses only built-in Spark functions.

    conversation := turn*
    turn         := template.begin content template.separator content template.end
    content      := any text without a control string

Each turn is first rendered unescaped and parsed back. If it does not round-trip exactly, it is retried with
stronger escaping. This prevents content from injecting extra turns while leaving safe text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    format_string,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
    zip_with,
)

from cohort_courier.llm.prefix_sums import with_exclusive_prefix_sum
from cohort_courier.operators.lookup import Lookup

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn delimiters, other reserved control strings, and the roles included in the training loss.

    A control string is escaped by inserting a backslash after its first character: `</s>` becomes `<\\/s>`.
    """

    begin: str = "<s>[ROLE]"
    separator: str = "[/ROLE]"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "<unk>",
        "[ROLE]",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        suffixes = {
            control[start:]
            for control in self.controls
            for start in range(1, len(control))
        }
        for delimiter in (self.separator, self.end):
            if any(
                delimiter.startswith(suffix) or suffix.startswith(delimiter)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"the end of a text could form a control string together with {delimiter}"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.separator, self.end, *self.reserved

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into unescaped (role, text) turns, or null if it does not match the grammar."""
        return F.transform(
            self._written_turns(formatted),
            lambda turn: _transform_turn_fields(turn, self.unescape),
        )

    def segments(self, formatted: Column) -> Column:
        """Split formatted text into (text, loss) segments. `loss` marks `learned_roles` content, not delimiters."""

        def split_turn(turn: Column) -> Column:
            header = concat(lit(self.begin), turn["role"], lit(self.separator))
            is_target = turn["role"].isin(*self.learned_roles)
            turn_segments = (
                (header, lit(False)),
                (turn["text"], is_target),
                (lit(self.end), lit(False)),
            )
            return array(
                *(
                    struct(text.alias("text"), loss.alias("loss"))
                    for text, loss in turn_segments
                )
            )

        return flatten(F.transform(self._written_turns(formatted), split_turn))

    def unescape(self, content: Column) -> Column:
        return regexp_replace(content, rf"([{self._openers}])\\", "$1")

    def render(self, turn: Column) -> Column:
        """Render a (role, text) turn with the minimum escaping needed to round-trip through the parser.

        Tries no escaping, then escaping control strings, then also escaping existing escape sequences.
        """
        escape_fns = [
            lambda content: content,
            self._escape(self._control),
            self._escape(rf"{self._control}|.\\"),
        ]
        candidates = []
        for escape in escape_fns:
            role = escape(turn["role"])
            text = escape(turn["text"])
            rendered = concat(
                lit(self.begin), role, lit(self.separator), text, lit(self.end)
            )
            candidates.append(when(self.parse(rendered) == array(turn), rendered))
        return coalesce(*candidates)

    def _written_turns(self, formatted: Column) -> Column:
        # Possessive quantifiers never backtrack, so parsing is deterministic and long text cannot overflow the stack.
        content_re = (
            f"((?:[^{self._openers}]++|(?!{self._control})[{self._openers}])*+)"
        )
        turn_re = f"{re.escape(self.begin)}{content_re}{re.escape(self.separator)}{content_re}{re.escape(self.end)}"
        roles, texts = (
            regexp_extract_all(formatted, lit(turn_re), group) for group in (1, 2)
        )
        return when(
            formatted.rlike(rf"\A(?:{turn_re})*+\z"),
            zip_with(roles, texts, _turn_struct),
        )

    def _escape(self, pattern: str) -> Callable[[Column], Column]:
        return lambda content: regexp_replace(
            content, f"(?s)(?={pattern})[{self._openers}]", r"$0\\"
        )

    @property
    def _control(self) -> str:
        return "|".join(map(re.escape, self.controls))

    @property
    def _openers(self) -> str:
        return "".join(sorted({re.escape(control[0]) for control in self.controls}))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training examples (conv_id, part_no, n_parts, formatted, segments).

    `segments` is the loss mask: consecutive spans of the formatted text, each flagged as included in the loss or not.
    Each part has at most `turns_per_part` turns, regardless of turn numbering, so very long conversations are spread
    across tasks. Concatenating the parts in `part_no` order gives the full conversation. Each complete part is
    parsed again, and the job fails unless its turns round-trip.

    A null role or text becomes an empty string, and text is never truncated. Null turn numbers sort last. Ties are
    broken by role and text, and duplicate rows are kept. Rows with a null `conv_id` form a single conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs room for at least one turn")
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    message = _transform_turn_fields(
        struct("role", "text"), lambda value: coalesce(make_valid_utf8(value), lit(""))
    )
    messages_df = turns_df.select(
        "conv_id", turn_number.alias("number"), message.alias("said")
    )
    parts = _with_part_numbers(messages_df, turns_per_part).groupBy(
        "conv_id", "part_no", "n_parts"
    )
    parts = parts.agg(
        sort_array(collect_list(struct("number", "said")))["said"].alias("turns")
    )

    rendered_df = parts.withColumn(
        "rendered", array_join(F.transform("turns", template.render), "")
    )
    error = raise_error(
        format_string(
            "conversation %s cannot be recovered from its formatted text", "conv_id"
        )
    )
    validated = when(
        template.parse(col("rendered")) == col("turns"), col("rendered")
    ).otherwise(error)
    formatted_df = rendered_df.select(
        "conv_id", "part_no", "n_parts", validated.alias("formatted")
    )
    return formatted_df.withColumn("segments", template.segments(col("formatted")))


def _with_part_numbers(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part_no` and `n_parts` to each turn. Only multi-part conversations are sorted."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = df.withColumn("conversation", struct("conv_id"))
    part_counts_df = keyed_df.groupBy("conversation").agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    multipart_lookup = Lookup.stored(
        part_counts_df.filter("n_parts > 1"), "conversation"
    )
    single_part_cols = {"part_no": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if not multipart_lookup.byte_count:
        return keyed_df.withColumns(single_part_cols)
    joined_df = multipart_lookup.attach(keyed_df)
    indexed_df = with_exclusive_prefix_sum(
        joined_df.filter("n_parts > 1"),
        "place",
        lit(1),
        "conversation",
        ["number", "said"],
    )
    multipart_df = indexed_df.withColumn(
        "part_no", expr(f"place DIV {turns_per_part:d}")
    ).drop("place")
    return (
        joined_df.filter("n_parts IS NULL")
        .withColumns(single_part_cols)
        .unionByName(multipart_df)
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _transform_turn_fields(
    turn: Column, transform: Callable[[Column], Column]
) -> Column:
    return _turn_struct(transform(turn["role"]), transform(turn["text"]))
