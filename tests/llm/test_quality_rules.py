import time

import pytest

from cohort_courier.llm import queries
from cohort_courier.llm.quality_rules import (
    RULES,
    TextMetrics,
    Rule,
    drop_rejected,
    apply_quality_rules,
    order_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_agrees_with_sql,
    to_multiset,
    get_physical_plan,
    to_sorted_tuples,
)

CLEAN_TEXT = generate_text(1, 120)
# Synthetic low-quality texts, keyed by the single rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 5 + "\n \n" * 9,
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": " ".join(word * 6 for word in CLEAN_TEXT.split()),
    "few_letters": CLEAN_TEXT.replace(" ", "1234567 "),
    "shouting": CLEAN_TEXT.upper(),
}


@pytest.mark.parametrize("name", [*LOW_QUALITY_TEXTS, None])
def test_each_rule_rejects_only_its_target_text(name):
    metrics = TextMetrics(bytes=LOW_QUALITY_TEXTS.get(name, CLEAN_TEXT).encode())
    assert [rule.name for rule in RULES if rule.rejects(metrics)] == (
        [name] if name else []
    )


def test_report_matches_reference_sql(spark, sample, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "a b c\r\na b c\na b c\r\n",
        generate_text(2, 50),
        generate_text(3, 100_000),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    for warehouse in (sample, str(tmp_path)):
        report = queries.rule_verdicts(spark, warehouse)
        assert_agrees_with_sql(queries.rule_verdicts, report, warehouse)
        assert get_physical_plan(report).count(
            "ArrowEvalPython"
        ) == 1 and "Exchange" not in get_physical_plan(report)


def test_verdicts_match_labels_for_documents_passing_base_check(spark, sample):
    labels = queries.read_table(spark, sample, "labels")
    verdicts_df = (
        queries.rule_verdicts(spark, sample)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert set(to_multiset(verdicts_df.select("quality", "kept"))) == {
        (0, False),
        (1, True),
    }


def test_rules_are_ordered_by_new_rejections_per_second(spark):
    def make_rule(name, delay_seconds, rejected_ids):
        return Rule(
            name,
            lambda metrics: time.sleep(delay_seconds)
            or int(metrics["bytes"]) in rejected_ids,
        )

    rules = [
        make_rule("useless", 0.0, range(0)),
        make_rule("slow", 0.05, range(20, 40)),
        make_rule("redundant", 0.01, range(8)),
        make_rule("decisive", 0.001, range(16)),
    ]
    ordered_rules = order_rules(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(40)]), rules
    )
    assert [rule.name for rule in ordered_rules] == [
        "decisive",
        "slow",
        "useless",
        "redundant",
    ]


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda metrics: not metrics["n_words"]),
        Rule("terse", lambda metrics: 9 / metrics["n_words"] > 5),
    ]
    verdicts_df = apply_quality_rules(
        documents(spark, enumerate(["", "a", "a b"])), rules, sample_rows=0
    )
    assert to_sorted_tuples(verdicts_df.drop("text")) == [
        (0, "empty", False),
        (1, "terse", False),
        (2, None, True),
    ]


def test_filters_edge_case_rows_independently_and_preserves_columns(spark):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_documents("la " * 500_000))
    )
    accepted_df = drop_rejected(docs)
    assert (
        to_multiset(accepted_df)
        == to_multiset(docs.filter("doc_id IS NULL OR doc_id < 0"))
        and accepted_df.count() == 3
    )
    assert to_multiset(
        apply_quality_rules(docs).filter("kept").select("doc_id")
    ) == to_multiset(accepted_df.select("doc_id"))
    assert drop_rejected(documents(spark, [])).collect() == []
