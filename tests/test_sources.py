"""Tests for data sources, intermediate table storage and the command-line interface."""

from importlib.resources import files
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohort_courier import SchemaError, SettingsError
from cohort_courier.cli import JOBS, main
from cohort_courier.settings import Source
from cohort_courier.sources.dataset import Dataset
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.workspace import materialise, scratch_folder, shared_folder
from tests.support import read_file_records, to_sorted_tuples
from tests.warehouse import make_edge_case_rows

SITE_FILE = str(files("cohort_courier.examples") / "site.toml")


def test_reads_tables_from_files_connector_options_and_catalog(spark, tmp_path):
    spark.range(1).write.orc(f"{tmp_path}/people.orc")
    spark.range(2).write.json(f"{tmp_path}/cdm.person")
    spark.range(3).write.saveAsTable("default.screened", path=f"{tmp_path}/screened")
    file_source = Source(str(tmp_path), "orc", names={"person": "people"})
    connector_source = Source(
        f"{tmp_path}/cdm", "json", path="", options={"path": "{location}.{table}"}
    )
    catalog_source = Source("default", "catalog", names={"pre_cohort": "screened"})
    try:
        assert Dataset(spark, connector_source)["person"].count() == 2
        tables = Dataset(spark, file_source, catalog_source).tables(
            ["person", "pre_cohort"]
        )
        assert [df.count() for df in tables.values()] == [1, 3]
    finally:
        spark.sql("DROP TABLE default.screened")


def test_applies_per_table_reader_options_and_reports_missing_table(spark, tmp_path):
    (tmp_path / "person.csv").write_text("a,b\n1,2\n")
    (tmp_path / "death.csv").write_text("a;b\n1;2\n")
    source = Source(
        str(tmp_path),
        "csv",
        options={"header": "true"},
        table_options={"death": {"sep": ";"}},
    )
    dataset = Dataset(spark, source)
    assert dataset["person"].columns == dataset["death"].columns == ["a", "b"]
    with pytest.raises(SchemaError, match="has no table provider"):
        dataset["provider"]


def test_writes_intermediate_tables_to_checkpoint_dir(spark):
    def make_fake_session(master, checkpoint_dir):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        shared_folder(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared/cohort_courier"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", None))
    input_files = materialise(spark.range(3), "ids").inputFiles()
    assert input_files and all(
        shared_folder(spark).removeprefix("file:") in path for path in input_files
    )


def test_scratch_folder_is_removed_on_failure_and_sibling_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "neighbour").write_text("stays")
    with pytest.raises(KeyboardInterrupt), scratch_folder(
        spark, str(tmp_path)
    ) as scratch_dir:
        Path(scratch_dir, "draft").write_text("goes")
        raise KeyboardInterrupt
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_cli_exports_submission(spark, odd, tmp_path):
    override_file = tmp_path / "own.toml"
    override_file.write_text(
        f"source.location = '{odd}'\ntables.built_in = 'person'\noutput.folder = '{tmp_path}/out'"
    )
    assert (
        main(
            [
                "export_submission",
                SITE_FILE,
                str(override_file),
                "--report",
                f"{tmp_path}/report",
            ]
        )
        == 0
    )
    assert len(read_file_records(tmp_path / "out/DATAFILES/PERSON.csv")) == len(
        make_edge_case_rows("person")
    )
    paths = to_sorted_tuples(spark.read.parquet(f"{tmp_path}/report").select("path"))
    assert paths == [("DATAFILES/PERSON.csv",), ("DATA_COUNTS.csv",), ("MANIFEST.csv",)]
    assert (
        main(
            [
                "export_submission",
                SITE_FILE,
                str(override_file),
                "--report",
                f"{tmp_path}/report",
            ]
        )
        == 1
    )


def test_cli_exits_nonzero_on_failure(spark, odd, tmp_path, caplog):
    assert main(["export_date_shifted", SITE_FILE, "--source", odd]) == 1
    assert "needs a secret" in caplog.text
    assert (
        main(
            ["export_with_quarantine", SITE_FILE, "--source", odd, "--table", "person"]
        )
        == 1
    )
    assert "cannot work on person" in caplog.text
    assert main(["manifest", f"{tmp_path}/absent.toml"]) == 1
    for args in (
        ["extract_table", SITE_FILE],
        ["manifest", SITE_FILE, "--table", "person"],
    ):
        with pytest.raises(SystemExit):
            main(args)


def test_cli_sets_exit_code_from_fail_if_and_cleans_up_intermediate_tables(
    spark, odd, caplog
):
    entries_before = Storage(spark).names(shared_folder(spark))
    args = ["control_map_audit", SITE_FILE, "--source", odd, "--fail-if"]
    assert main([*args, "row_count = 0"]) == 0
    assert main([*args, "row_count > 0"]) == 1
    assert "row_count > 0 holds for" in caplog.text
    assert Storage(spark).names(shared_folder(spark)) == entries_before


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
