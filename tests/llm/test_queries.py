"""Test that every document report handles tables containing only null or invalid text."""

import pytest

from cohort_courier.llm import queries
from tests.support import to_sorted_tuples

REPORTS = [
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.token_round_trip,
    queries.document_languages,
    queries.source_mix,
    queries.rule_verdicts,
    queries.document_token_counts,
    queries.repeated_passages,
]


@pytest.fixture(scope="module")
def useless(spark, tmp_path_factory):
    """Create a warehouse with two document files: one with null text and one with deliberately invalid UTF-8."""
    warehouse = tmp_path_factory.mktemp("useless")
    text_expr = "IF(id = 0, NULL, string(unhex(repeat('FFC3', 40))))"
    docs = spark.range(0, 2, 1, 2).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "'xx' AS lang", "string(NULL) source"
    )
    docs.write.parquet(f"{warehouse}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS quality").write.parquet(
        f"{warehouse}/labels.parquet"
    )
    return str(warehouse)


@pytest.mark.parametrize("report", REPORTS)
def test_returns_one_row_per_document(spark, useless, report):
    assert [row[0] for row in to_sorted_tuples(report(spark, useless))] == [0, 1]
