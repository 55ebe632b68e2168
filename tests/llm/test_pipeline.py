from functools import partial

import pytest

import corpus_pipeline
from cohort_courier.llm import queries
from cohort_courier.llm.bpe import decode_documents, load_vocabulary
from cohort_courier.llm.tokenizer_files import tokenizer_path
from cohort_courier.sources import workspace
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    long_text = generate_text("long", 3000)
    passage = generate_text("passage", 60)
    texts = {
        1: long_text,
        2: long_text,
        3: long_text + " near copy",
        4: "too short",
        5: f"{generate_text(5, 200)}:{passage}",
        6: f"{passage}!{generate_text(6, 200)}",
        7: None,
    }
    rows = [(doc_id, text, "xx", "small", 0) for doc_id, text in texts.items()]
    rows += [
        (doc_id, generate_text(doc_id, 500), None, "large", None)
        for doc_id in range(100, 200)
    ]
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    vocabulary = load_vocabulary(spark, tokenizer_path(queries.RANK_FILE))
    decoded_df = decode_documents(corpus_pipeline.run(spark, str(tmp_path)), vocabulary)
    expected = {1: texts[1], 5: texts[5], 6: texts[6].removeprefix(passage)}
    small_source_df = decoded_df.filter("source = 'small'").selectExpr(
        "doc_id", "string(decoded)", "n_chars"
    )
    assert to_multiset(small_source_df) == {
        (doc_id, text, len(text)): 3 for doc_id, text in expected.items()
    }
    total_words = sum(
        len(text.split()) * copies
        for (text,), copies in to_multiset(decoded_df.select("decoded")).items()
    )
    assert total_words == pytest.approx(
        100 * 500 + sum(len(text.split()) for text in expected.values()), abs=500
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, name, stage
):
    rows = [
        (*row, None, None if n % 2 else "a", None)
        for n, row in enumerate(make_edge_case_documents(generate_text(3, 50_000)))
    ]
    docs = with_clashing_columns(documents(spark, rows, EXTRA_COLUMNS_DDL))
    actual_df = workspace.materialise(stage(spark, docs, "unused"), name)
    assert actual_df.columns == [
        column for column in docs.columns if (name, column) != ("bpe_encoding", "text")
    ]
    assert set(to_multiset(actual_df.select("`a.b`", "row_key", "copies", "kept"))) == {
        ("extra",) * 4
    }
    assert stage(spark, docs.limit(0), "unused").collect() == []


def test_resumes_after_last_completed_stage_unless_tables_changed(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"c"}

    def stub_stage(name, spark, docs, sf_dir):
        started_stages.append(name)
        suffix_expr = (
            "raise_error('made-up failure')" if name in failing_stages else f"'{name}'"
        )
        return docs.selectExpr("doc_id", f"concat(text, {suffix_expr}) AS text")

    def run_pipeline():
        started_stages.clear()
        texts_df = corpus_pipeline.run_resumably(
            spark, str(tmp_path), f"{tmp_path}/work"
        ).select("text")
        return "".join(started_stages), sorted(text for (text,) in texts_df.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, partial(stub_stage, name)) for name in "abc"]
    )
    documents(spark, [(1, "1")]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == ("c", ["1abc"])
    assert run_pipeline() == ("", ["1abc"])
    next(tmp_path.glob("work/b-*/part-*")).write_bytes(b"made-up damage")
    assert run_pipeline() == ("bc", ["1abc"])
    documents(spark, [(2, "2")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run_pipeline() == ("abc", ["1abc", "2abc"])


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    def list_stored_stages():
        return sorted(
            marker.parent.name[0] for marker in tmp_path.glob("shared/**/_SUCCESS")
        )

    def stub_stage(spark, docs, sf_dir):
        snapshots.append(list_stored_stages())
        return docs

    snapshots = []
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: f"{tmp_path}/shared")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, stub_stage) for name in "abcd"]
    )
    documents(spark, [(1, "text")]).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == {(1, "text"): 1}
    assert [*snapshots, list_stored_stages()] == [[], ["a"], ["b"], ["c"], ["d"]]
