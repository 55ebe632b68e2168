"""Typed site settings, loaded from TOML or YAML files and validated on load."""

from __future__ import annotations

import dataclasses
import os
import re
import tomllib
import typing
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from importlib.resources.abc import Traversable
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, Literal

from cohort_courier.errors import SettingsError
from cohort_courier.model import COHORT_TABLES, SCHEMAS

BUILT_IN_TABLES = tuple(name for name in SCHEMAS if name not in COHORT_TABLES)

BadTimePolicy = Literal["fail", "null"]
DerivedTable = Literal["observation_period", "death", "drug_era", "condition_era"]


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class Site:
    """Metadata about the submitting site, reported in the manifest."""

    abbreviation: str
    name: str
    contact_name: str
    contact_email: str
    cdm_name: str = "OMOP"
    cdm_version: str = "5.3.1"
    dates_shifted: bool = False
    max_shift_days: str = "NA"
    phenotype_column_prefix: str = ""

    def shifted_by(self, max_days: int) -> Site:
        """Return a copy that reports this date shift added to any shift already applied in the warehouse."""
        prior_days = self.max_shift_days if self.dates_shifted else "0"
        total_days = (
            str(int(prior_days) + max_days) if prior_days.isdecimal() else "UNKNOWN"
        )
        return dataclasses.replace(self, dates_shifted=True, max_shift_days=total_days)


@dataclass(frozen=True)
class Schedule:
    """The submission's run date, data latency and interval until the next submission."""

    run_date: date = field(default_factory=lambda: datetime.now(UTC).date())
    latency_days: int = 0
    days_between_submissions: int = 0

    @property
    def update_date(self) -> date:
        return self.run_date - timedelta(self.latency_days)

    @property
    def next_submission_date(self) -> date:
        return self.run_date + timedelta(self.days_between_submissions)


@dataclass(frozen=True)
class Source:
    """The location and format of a set of source tables.

    `options` are passed to the Spark reader, and `table_options` extend or override them per table.
    `names` maps data model table names to physical table names.
    """

    location: str = ""
    format: str = "parquet"
    path: str = "{location}/{table}.{format}"
    options: dict[str, str] = field(default_factory=dict, repr=False)
    table_options: dict[str, dict[str, str]] = field(default_factory=dict, repr=False)
    names: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Tables:
    """The tables to submit, and those to derive because the warehouse lacks them.

    `person_columns` lists the columns used to filter a table to the cohort; a table with none is submitted in full.
    """

    built_in: tuple[str, ...] = BUILT_IN_TABLES
    added: tuple[str, ...] = ()
    derived: tuple[DerivedTable, ...] = ()
    person_columns: dict[str, tuple[str, ...]] = field(default_factory=dict)
    on_bad_time: BadTimePolicy = "fail"
    on_missing_statement: Literal["skip", "fail"] = "skip"

    def __post_init__(self) -> None:
        for name in self.built_in:
            _require(
                name in BUILT_IN_TABLES,
                f"tables.built_in: {name!r} has no built-in extract",
            )
        for name in self.added:
            _require(
                re.fullmatch(r"[a-z][a-z0-9_]*", name),
                f"tables.added: {name!r} is no lower-case table name",
            )


@dataclass(frozen=True)
class Output:
    """Output settings for the outbound delivery, and the site folder for tables that must stay on site."""

    folder: str | None = None
    site_folder: str | None = None
    manifest: bool = True
    amend: bool = False
    quoting: Literal["backslash", "doubled"] = "backslash"
    single_files: bool = False
    max_records: int = 1_000_000
    parallel_tables: int = 8

    def __post_init__(self) -> None:
        _require(self.max_records > 0, "output.max_records must be positive")
        _require(self.parallel_tables > 0, "output.parallel_tables must be positive")


@dataclass(frozen=True)
class Staging:
    """Where an export is staged before publishing, with checksum verification and retention options."""

    folder: str | None = None
    verify_checksums: bool = True
    keep: bool = False


@dataclass(frozen=True)
class Cohort:
    """Whether controls are submitted, and the minimum safe group size (the k-anonymity threshold)."""

    include_controls: bool = True
    smallest_safe_group: int = 3


@dataclass(frozen=True)
class Screening:
    """The study's case definition and the number of controls per case.

    `code_table` names a table of (concept_id, kind) whose codes are added to those listed here.
    """

    start_date: date
    vocabulary_version: str
    phenotype_version: str
    certain_diagnoses: tuple[int, ...] = ()
    suggestive_diagnoses: tuple[int, ...] = ()
    tests: tuple[int, ...] = ()
    positive_results: tuple[int, ...] = ()
    code_table: str | None = None
    controls_per_case: int = 2
    least_days_in_care: int = 0

    def __post_init__(self) -> None:
        _require(
            self.controls_per_case > 0, "screening.controls_per_case must be positive"
        )


@dataclass(frozen=True)
class Checks:
    """The grace period for results and billing recorded after a death; later events are implausible."""

    days_after_death: int = 60

    def __post_init__(self) -> None:
        _require(
            self.days_after_death >= 0, "checks.days_after_death must not be negative"
        )


@dataclass(frozen=True)
class DateShift:
    """The maximum date shift and its secret, given inline or as the name of an environment variable."""

    max_days: int = 30
    secret: str | None = field(default=None, repr=False)
    secret_variable: str | None = None

    def __post_init__(self) -> None:
        _require(self.max_days > 0, "date_shift.max_days must be positive")

    def reveal_secret(self) -> str:
        secret = (
            os.environ.get(self.secret_variable)
            if self.secret_variable
            else self.secret
        )
        _require(secret, "date_shift needs a secret, or a secret_variable that is set")
        return secret


@dataclass(frozen=True)
class Trial:
    """The fraction of the cohort to sample for a trial submission, and the key that seeds the sample."""

    share: float = 0.1
    key: str = ""

    def __post_init__(self) -> None:
        _require(0 <= self.share <= 1, "trial.share must lie between 0 and 1")


@dataclass(frozen=True)
class Template:
    """A parameterized SQL statement that is run once for each set of parameter values."""

    sql: str
    runs: tuple[dict[str, Any], ...]

    def __post_init__(self) -> None:
        _require(self.runs, "template.runs must not be empty")


@dataclass(frozen=True)
class Buckets:
    """Range bucketing for tables updated in place: about `count` id ranges, or more if they would exceed `max_rows`."""

    count: int = 16
    max_rows: int = 10_000_000

    def __post_init__(self) -> None:
        _require(
            self.count > 0 and self.max_rows > 0,
            "buckets.count and buckets.max_rows must be positive",
        )


@dataclass(frozen=True)
class Stream:
    """Streaming settings. Without a trigger interval, a stream processes the available data and then stops."""

    interval: str | None = None
    files_per_batch: int = 10_000

    def __post_init__(self) -> None:
        _require(self.files_per_batch > 0, "stream.files_per_batch must be positive")


@dataclass(frozen=True)
class Settings:
    """The top-level configuration, with one field per section of a settings file."""

    site: Site
    schedule: Schedule = field(default_factory=Schedule)
    source: Source = field(default_factory=Source)
    cohort_source: Source | None = None
    tables: Tables = field(default_factory=Tables)
    statements: dict[str, str] = field(default_factory=dict)
    parameters: dict[str, Any] = field(default_factory=dict)
    template: Template | None = None
    output: Output = Output()
    staging: Staging = Staging()
    cohort: Cohort = Cohort()
    screening: Screening | None = None
    checks: Checks = Checks()
    date_shift: DateShift = DateShift()
    trial: Trial = Trial()
    buckets: Buckets = Buckets()
    stream: Stream = Stream()

    def changed(self, section: str, **overrides: Any) -> Settings:
        """Return a copy with the given values overridden in one section."""
        return dataclasses.replace(
            self, **{section: dataclasses.replace(getattr(self, section), **overrides)}
        )

    def required(self, section: str) -> Any:
        """Return an optional section that the current job requires, or raise SettingsError if it is not set."""
        _require(getattr(self, section), f"this job needs the section [{section}]")
        return getattr(self, section)


def load_settings(*files: str | Traversable) -> Settings:
    """Load and merge settings files; values in later files override those in earlier ones."""
    documents = [
        _parse_file(Path(file) if isinstance(file, str) else file) for file in files
    ]
    return _convert(reduce(_merge, documents, {}), Settings, "settings")


def _parse_file(path: Traversable) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.name.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise SettingsError(
                f"{path}: YAML settings need the PyYAML package"
            ) from error
        parse = yaml.safe_load
        syntax_error = yaml.YAMLError
    else:
        parse = tomllib.loads
        syntax_error = tomllib.TOMLDecodeError
    try:
        return _convert(parse(text) or {}, dict[str, Any], str(path))
    except syntax_error as error:
        raise SettingsError(f"{path}: {error}") from error


def _merge(base: Any, over: Any) -> Any:
    if isinstance(base, dict) and isinstance(over, dict):
        return base | {key: _merge(base.get(key), value) for key, value in over.items()}
    return over


def _convert(value: Any, kind: Any, key_path: str) -> Any:
    """Validate a parsed value and convert it to the type declared in the settings dataclasses."""
    origin = typing.get_origin(kind)
    type_args = typing.get_args(kind)
    if kind is Any or (value is None and NoneType in type_args):
        return value
    if origin is UnionType:
        return _convert(value, type_args[0], key_path)
    if origin is Literal:
        _require(
            value in type_args, f"{key_path} must be one of {', '.join(type_args)}"
        )
        return value
    if origin is tuple:
        items = (
            value.replace(",", " ").split()
            if isinstance(value, str)
            else _convert(value, list, key_path)
        )
        return tuple(_convert(item, type_args[0], key_path) for item in items)
    if origin is dict:
        entries = _convert(value, dict, key_path).items()
        return {
            key: _convert(item, type_args[1], f"{key_path}.{key}")
            for key, item in entries
        }
    if dataclasses.is_dataclass(kind):
        return _convert_section(_convert(value, dict, key_path), kind, key_path)
    _require(
        type(value) is kind or (kind, type(value)) == (float, int),
        f"{key_path} must be of type {kind.__name__}",
    )
    return value


def _convert_section(values: dict, kind: type, key_path: str) -> Any:
    hints = typing.get_type_hints(kind)
    for key in values:
        _require(key in hints, f"{key_path}.{key} is no setting")
    for field_def in dataclasses.fields(kind):
        is_required = (
            field_def.default is field_def.default_factory is dataclasses.MISSING
        )
        _require(
            field_def.name in values or not is_required,
            f"{key_path}.{field_def.name} is missing",
        )
    return kind(
        **{
            key: _convert(value, hints[key], f"{key_path}.{key}")
            for key, value in values.items()
        }
    )
