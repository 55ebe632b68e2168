"""Test that Spark task retries do not change results."""

import pyarrow.compute as pc
import pytest
from pyspark import cloudpickle

import tests
from cohort_courier.llm.chat import format_conversations
from cohort_courier.llm.mixing import weights_by_name, plan_mix
from cohort_courier.llm.simhash import simhash_groups
from cohort_courier.llm.suffix_dedup import find_repeats
from cohort_courier.llm.token_counts import TokenCounter, count_tokens
from cohort_courier.sources.workspace import unique_path
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset
from tests.test_retries import with_first_attempt_failure

CHAT_TURN_EXPRS = ("source AS conv_id", "doc_id % 3 AS turn", "'user' AS role", "text")
# Stub tokenizer that counts one token per byte.
BYTE_COUNTER = TokenCounter(
    lambda texts: pc.binary_length(texts).cast("int64"), "bytes"
)
OPERATORS = {
    "simhash": simhash_groups,
    "suffix arrays": lambda docs: find_repeats(docs, batches=2).selectExpr(
        "doc_id", "string(spans)"
    ),
    "mixing": lambda docs: plan_mix(docs, weights_by_name({"0": 1, "1": 4})),
    "chat": lambda docs: format_conversations(
        docs.selectExpr(*CHAT_TURN_EXPRS), turns_per_part=7
    ).drop("segments"),
    "token counts": lambda docs: count_tokens(
        docs, BYTE_COUNTER, unique_path(docs.sparkSession, "cache")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_when_every_input_task_is_retried(spark, name):
    docs = documents(
        spark,
        [(n, generate_text(n % 20, 40), str(n % 2)) for n in range(60)],
        ", source string",
    )
    cloudpickle.register_pickle_by_value(tests)
    try:
        flaky_docs = with_first_attempt_failure(docs)
    finally:
        cloudpickle.unregister_pickle_by_value(tests)
    assert to_multiset(OPERATORS[name](flaky_docs)) == to_multiset(
        OPERATORS[name](docs)
    )
