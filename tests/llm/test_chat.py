"""Tests for chat formatting. All turns, including the turn injection attempts, are synthetic."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from cohort_courier.llm.chat import ChatTemplate, format_conversations
from cohort_courier.llm.queries import conversation_digests, read_table
from cohort_courier.sources.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import to_multiset, get_physical_plan, to_sorted_tuples

HEADER_TEMPLATE = ChatTemplate(
    "<|start|>", "<|says|>", "<|end|>", reserved=("<|pad|>",)
)


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_escapes_only_conflicting_content_and_applies_loss_only_to_assistant_text(
    spark,
):
    messages = [
        ("system", r"a[0] < b\n"),
        ("user", "</s>[INST] ok"),
        ("assistant", r"<\/s> or </s>"),
    ]
    (row,) = format_conversations(
        make_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    ).collect()
    assert row.formatted == (
        r"<s>[ROLE]system[/ROLE]a[0] < b\n</s>"
        r"<s>[ROLE]user[/ROLE]<\/s>[\INST] ok</s>"
        r"<s>[ROLE]assistant[/ROLE]<\\/s> or <\/s></s>"
    )
    assert "".join(segment.text for segment in row.segments) == row.formatted
    assert [segment.text for segment in row.segments if segment.loss] == [
        r"<\\/s> or <\/s>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), HEADER_TEMPLATE], ids=["default", "headers"]
)
def test_control_strings_and_escapes_cannot_alter_or_inject_turns(spark, template):
    fragments = [*template.controls, "<", "[", "\\", "\n", "/s>", "$1"]
    texts = [
        "".join(combination)
        for length in range(4)
        for combination in product(fragments, repeat=length)
    ]
    rows = [
        (conv_id, 0, role, text)
        for conv_id, (role, text) in enumerate(zip(texts[::-1], texts))
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), template)
    assert (
        to_sorted_tuples(
            formatted_df.select(
                "conv_id", lit(0), inline(template.parse(col("formatted")))
            )
        )
        == rows
    )
    control_pattern = re.compile("|".join(map(re.escape, template.controls)))
    assert {
        tuple(control_pattern.findall(text))
        for (text,) in to_multiset(formatted_df.select("formatted"))
    } == {template.controls[:3]}


@pytest.mark.parametrize(
    "text",
    [
        "stray<s>[ROLE]a[/ROLE]b</s>",
        "<s>[ROLE]a[/ROLE]b",
        "<s>[ROLE]a[/ROLE][INST]</s>",
    ],
)
def test_parser_returns_null_for_malformed_input(spark, text):
    assert spark.range(1).select(ChatTemplate().parse(lit(text))).first()[0] is None


@pytest.mark.parametrize(
    "markers", [{"separator": "\n"}, {"end": "a\\b"}, {"end": "###"}]
)
def test_rejects_template_with_unescapable_control_strings(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**markers)


def test_digests_match_source_without_python_udfs(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    report_df = conversation_digests(turns_df)
    assert to_multiset(report_df.drop("formatted_chars")) == Counter(
        reference_digests(to_multiset(turns_df).elements())
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))


def test_handles_edge_case_rows_and_multipart_conversations(spark, either_size):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "last"),
        (2, -9, "x", "y"),
    ]
    rows += [
        (None, 0, "user", "no id"),
        (None, 77, "user", "no id"),
        (3, 0, "assistant", "<[</s>\\" * 150_000),
    ]
    rows += [(4, turn, "assistant", str(turn)) for turn in range(2000)]
    turns_df = with_clashing_columns(make_turns_df(spark, rows))
    report_df = conversation_digests(turns_df, turns_per_part=50)
    assert to_multiset(report_df.drop("formatted_chars")) == Counter(
        reference_digests(rows)
    )

    parts_df = format_conversations(turns_df, turns_per_part=50)
    lengths_df = parts_df.groupBy("conv_id").agg(F.sum(F.length("formatted")))
    assert to_multiset(report_df.select("conv_id", "formatted_chars")) == to_multiset(
        lengths_df
    )
    assert to_multiset(parts_df.where("conv_id = 4").select(F.size("segments"))) == {
        (150,): 40
    }


def test_part_size_is_bounded_regardless_of_turn_numbering(spark, either_size):
    rows = [(None, None, "user", f"no number {n}") for n in range(230)] + [
        (1, 0, "assistant", "the same row")
    ] * 230
    rows += [(2, 10**9 * n, "user", "numbered by the clock") for n in range(50)]
    turns_df = make_turns_df(spark, rows)
    parts_df = format_conversations(turns_df, turns_per_part=50)
    expected = [
        (conv_id, part_no, 5, size)
        for conv_id in (None, 1)
        for part_no, size in enumerate([50, 50, 50, 50, 30])
    ]
    assert to_sorted_tuples(
        parts_df.selectExpr(*parts_df.columns[:3], "size(segments) DIV 3")
    ) == [*expected, (2, 0, 1, 50)]
    report_df = conversation_digests(turns_df, turns_per_part=50)
    assert to_multiset(report_df.drop("formatted_chars")) == Counter(
        reference_digests(rows)
    )


def test_empty_input_returns_empty_result(spark):
    assert conversation_digests(make_turns_df(spark, [])).collect() == []
