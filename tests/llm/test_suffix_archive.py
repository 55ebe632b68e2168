import shutil
from pathlib import Path

import pytest

from cohort_courier.errors import SettingsError
from cohort_courier.llm import suffix_archive
from cohort_courier.llm.suffix_archive import SuffixArchive
from cohort_courier.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_suffix_dedup import (
    make_overlapping_texts,
    spans_by_brute_force,
    collect_spans,
)
from tests.support import to_sorted_tuples


def test_incremental_search_matches_full_search_with_unused_folders_removed(
    spark, tmp_path
):
    rows, spans, archive_dir = sorted(make_overlapping_texts(7, 50)), {}, tmp_path / "0"
    SuffixArchive.create(
        spark, str(archive_dir), capacity_bytes=100_000, shard_bytes=20_000
    )
    for increment, (start, stop, batches) in enumerate(
        [(0, 50, 1), (50, 130, 2), (130, None, 1)], start=1
    ):
        archive = SuffixArchive(spark, str(archive_dir))
        files_before = {
            path: path.read_bytes() for path in archive_dir.rglob("*") if path.is_file()
        }
        spans |= collect_spans(
            archive.add(
                f"crawl {increment}", documents(spark, rows[start:stop]), batches
            )
        )
        assert {path: path.read_bytes() for path in files_before} == files_before
        unused_dirs = [Path(path).name for path in archive.unused_folders()]
        assert len(unused_dirs) == increment - 1
        archive_dir = shutil.copytree(
            archive_dir,
            tmp_path / str(increment),
            ignore=shutil.ignore_patterns(*unused_dirs),
        )
    assert spans == spans_by_brute_force(rows)
    assert not [table for table in spark.catalog.listTables() if "suffix" in table.name]


def test_passage_that_becomes_hot_key_in_later_increment_is_still_matched(
    spark, tmp_path
):
    passage = generate_text("passage", 14, "é ba 😀 ken")
    rows = [
        (n, f"{generate_text(n, 6)} {passage} {generate_text(-n, 6)}")
        for n in range(1, 600)
    ]
    archive = SuffixArchive.create(
        spark, str(tmp_path), capacity_bytes=200_000, shard_bytes=4000
    )
    assert collect_spans(archive.add("rare", documents(spark, [(0, passage)]))) == {}
    assert not archive._state().crowded_keys
    assert collect_spans(
        archive.add("common", documents(spark, rows))
    ) == spans_by_brute_force([(0, passage), *rows])
    assert archive._state().crowded_keys


def test_add_is_idempotent_after_interruption_or_replay(spark, tmp_path, monkeypatch):
    def raise_interrupted(matches):
        raise InterruptedError

    old_text = generate_text("old", 40)
    new_text = generate_text("new", 40)
    archive = SuffixArchive.create(spark, str(tmp_path), 10_000)
    docs = documents(spark, [(1, f"{old_text}|{new_text}")])
    archive.add("first", documents(spark, [(9, old_text)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(suffix_archive, "maximal_runs", raise_interrupted)
        archive.add("second", docs)
    for _ in range(2):
        assert to_sorted_tuples(
            remove_repeated_spans(docs, archive.add("second", docs))
        ) == [(1, f"|{new_text}")]


def test_handles_empty_and_edge_case_increments(spark, tmp_path):
    archive = SuffixArchive.create(spark, str(tmp_path), 10**6)
    rows = make_edge_case_documents(generate_text(1, 20_000))
    assert archive.add("empty", documents(spark, [])).collect() == []
    assert collect_spans(
        archive.add("odd", with_clashing_columns(documents(spark, rows)))
    ) == spans_by_brute_force(rows)


def test_raises_on_missing_full_or_existing_archive(spark, tmp_path):
    docs = documents(spark, [(1, generate_text(1, 100))])
    with pytest.raises(SettingsError, match="no suffix archive"):
        SuffixArchive(spark, str(tmp_path)).add("first", docs)
    with pytest.raises(SettingsError, match="would exceed"):
        SuffixArchive.create(
            spark, str(tmp_path), capacity_bytes=100, shard_bytes=100
        ).add("first", docs)
    with pytest.raises(SettingsError, match="already"):
        SuffixArchive.create(spark, str(tmp_path), capacity_bytes=100)
