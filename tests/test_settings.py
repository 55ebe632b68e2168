import dataclasses
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

import cohort_courier.settings
from cohort_courier import SettingsError, examples, load_settings
from cohort_courier.plans.exporting import get_export_tables
from cohort_courier.settings import DateShift

# The site details and secrets in this file are dummy test values.
SITE_TOML = '[site]\nabbreviation = "X"\nname = "X Clinic"\ncontact_name = "A B"\ncontact_email = "a@example.invalid"\n'


def load(tmp_path, *contents, suffix="toml"):
    paths = [tmp_path / f"{index}.{suffix}" for index in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_text(content)
    return load_settings(*map(str, paths))


def test_site_only_config_defaults_to_all_tables_and_current_date(tmp_path):
    start_date = datetime.now(UTC).date()
    settings = load(tmp_path, SITE_TOML)
    assert get_export_tables(settings) == list(examples.ALL_TABLES.tables.built_in)
    assert start_date <= settings.schedule.run_date <= datetime.now(UTC).date()
    assert settings.tables.on_bad_time == "fail"


def test_later_file_overrides_individual_values(tmp_path):
    override_toml = '[site]\nname = "Y"\n[schedule]\nlatency_days = -2'
    settings = load(
        tmp_path, SITE_TOML + "[schedule]\nrun_date = 2024-03-01", override_toml
    )
    assert (settings.site.abbreviation, settings.site.name) == ("X", "Y")
    assert settings.schedule.update_date == date(2024, 3, 3)


def test_yaml_and_toml_load_identical_settings(tmp_path):
    pytest.importorskip("yaml")
    site_yaml = "site: {abbreviation: X, name: X Clinic, contact_name: A B, contact_email: a@example.invalid}\n"
    yaml_settings = load(
        tmp_path,
        site_yaml + "schedule: {run_date: 2024-03-01}\noutput: {folder: null}",
        suffix="yaml",
    )
    assert yaml_settings == load(
        tmp_path, SITE_TOML + "[schedule]\nrun_date = 2024-03-01"
    )


def test_comma_separated_table_list_is_trimmed_and_deduplicated(tmp_path):
    tables_toml = '[tables]\nbuilt_in = "death, person"\nadded = " b,a , person,b,none"\n[statements]\na = "x"\nb = "y"'
    settings = load(tmp_path, SITE_TOML + tables_toml)
    assert get_export_tables(settings) == ["death", "person", "b", "a"]
    with pytest.raises(SettingsError, match="none"):
        get_export_tables(settings.changed("tables", on_missing_statement="fail"))


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "settings.site is missing"),
        ("[site", "0.toml"),
        (SITE_TOML + "nmae = 'x'", "site.nmae is no setting"),
        (SITE_TOML + "cdm_version = 5.30", "cdm_version must be of type str"),
        (
            SITE_TOML + "[schedule]\nlatency_days = true",
            "latency_days must be of type int",
        ),
        (SITE_TOML + "[output]\nquoting = 'none'", "backslash, doubled"),
        (SITE_TOML + "[output]\nmax_records = 0", "must be positive"),
        (SITE_TOML + "[tables]\nbuilt_in = ['note']", "no built-in extract"),
        (SITE_TOML + "[tables]\nadded = ['../elsewhere']", "table name"),
        (SITE_TOML + "[tables]\nderived = ['person']", "must be one of"),
        (SITE_TOML + "[trial]\nshare = 2", "between 0 and 1"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load(tmp_path, text)


def test_every_setting_is_documented():
    docs = (Path(__file__).parents[1] / "docs/settings.md").read_text(encoding="utf-8")
    sections = [
        obj
        for obj in vars(cohort_courier.settings).values()
        if dataclasses.is_dataclass(obj)
    ]
    field_names = {
        field.name for section in sections for field in dataclasses.fields(section)
    }
    assert {name for name in field_names if f"`{name}`" not in docs} == set()


def test_secret_is_read_from_environment_and_excluded_from_repr(monkeypatch):
    assert "hush" not in repr(DateShift(secret="hush"))
    date_shift = DateShift(secret="hush", secret_variable="SHIFT_SECRET")
    with pytest.raises(SettingsError):
        date_shift.reveal_secret()
    monkeypatch.setenv("SHIFT_SECRET", "quiet")
    assert date_shift.reveal_secret() == "quiet"
