"""Helpers for building small test warehouses. All people, addresses and notes are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohort_courier.model import EVENT_TABLES, SCHEMAS

_SCHEMAS = SCHEMAS | {
    "note": """
        note_id bigint, person_id bigint, note_date date, note_datetime timestamp_ntz, note_type_concept_id bigint,
        note_class_concept_id bigint, note_title string, note_text string, provider_id bigint,
        visit_occurrence_id bigint""",
    "study_concept": "entry_id bigint, concept_id bigint, kind string, concept_name string",
}
_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

STORED_TABLES = (
    "person",
    "location",
    "provider",
    *EVENT_TABLES,
    "note",
    "pre_cohort",
    "control_map",
    "study_concept",
)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "\t\n",
        " padded ",
        "\xa0hard\xa0",
        "NA",
        "null",
        "007",
        "#1",
        "MRN-1",
        "see mrn-1.",
        "1 Elm (\\E) St",
    ),
    *(
        '"',
        '""',
        'say "hi"',
        "\\",
        "end\\",
        '\\"',
        "|",
        '"|"',
        "a|",
        "two\nlines",
        "cr\r\nlf",
        '"\n"',
        "last\n",
    ),
    *(
        "a\0b",
        "straße",
        "STRASSE",
        "é",
        "É",
        "😀",
        "at 1 ELM (\\e) ST: FeVer, coughs",
        "﻿mark",
    ),
    *("08:05", " 23:59:59 ", "24:00", "8:05", "08:05\n", "０８:０５", "12:60"),
]
_NUMBERS = [
    0.0,
    -0.0,
    -1.0,
    0.1,
    1e-5,
    7.0,
    1e10,
    9999999.0,
    5e-324,
    float("nan"),
    float("inf"),
    float("-inf"),
]
_IDS = [-(2**63), -7, 0, *range(1, 12), 2**40, 2**63 - 1]
_DATES = [
    *(
        date(1900, 1, 1),
        date(1969, 12, 31),
        date(2024, 3, 1),
        date(2024, 3, 2),
        date(2024, 3, 15),
        date(2099, 12, 31),
    ),
    *(date(2022, 11, 1) + timedelta(days) for days in (0, 1, 30, 31, 61, 62, 93, 131)),
]
_CODES = {
    "gender_concept_id": [0, 8507, 8532],
    "year_of_birth": [1900, 1970, 2023],
    "discharge_to_concept_id": [0, 4216643],
    "days_supply": [-1, 0, 1, 30],
}


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the data model's schema, filling missing columns with nulls."""
    fields = [column.split() for column in _SCHEMAS[table].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _TYPES[dtype]) for name, dtype in fields])
    )


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, table: str, columns: str, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows_to_dicts(columns, *rows)))


def table_path(folder: Path, table: str) -> Path:
    return folder / f"{'patient_location' if table == 'location' else table}.parquet"


def write_warehouse(folder: Path, **tables: list[dict]) -> str:
    """Write each warehouse table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in {*STORED_TABLES, *tables}:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), table_path(folder, table)
        )
    return str(folder)


def append_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table stored as a directory."""
    path = table_path(folder, table)
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        path / f"load-{len(list(path.iterdir()))}.parquet",
    )


def make_edge_case_rows(table: str, seed: int = 0) -> list[dict]:
    """Generate rows from a small pool of edge-case values, with many nulls, duplicates, updates and orphaned keys."""
    rng = random.Random(f"{table} {seed}")
    schema = make_arrow_table(table, []).schema
    has_unique_key = table in ("person", "location", "provider")
    non_null_columns = schema.names[
        : {"person": 3, "note": 3}.get(table, 4 if table in EVENT_TABLES else 1)
    ]

    def sample_value(field: pa.Field):
        if field.name not in non_null_columns and rng.random() < 0.2:
            return None
        if field.type == pa.int64():
            return rng.choice(
                _CODES.get(
                    field.name, [0, 1, 2**35] if "concept" in field.name else _IDS
                )
            )
        if field.type == pa.timestamp("us"):
            midnight = datetime.combine(rng.choice(_DATES), datetime.min.time())
            return midnight + timedelta(
                seconds=rng.choice([0, 9000, 9000.5, 86399.999999])
            )
        return rng.choice(
            {pa.float64(): _NUMBERS, pa.string(): EDGE_CASE_TEXTS, pa.date32(): _DATES}[
                field.type
            ]
        )

    count = (
        12
        if has_unique_key or table in ("pre_cohort", "control_map")
        else 40 if table == "visit_occurrence" else 200
    )
    rows = [{field.name: sample_value(field) for field in schema} for _ in range(count)]
    if has_unique_key:
        return [
            row | {schema.names[0]: key}
            for row, key in zip(rows, rng.sample(_IDS, count))
        ]
    if count == 200:
        rows[40:] = [
            row | {schema.names[0]: 100 + i} for i, row in enumerate(rows[40:])
        ]
    updated_rows = [
        row | {schema[-1].name: sample_value(schema[-1])}
        for row in rng.choices(rows, k=count // 10)
    ]
    rows += updated_rows + rng.choices(rows, k=count // 5)
    rng.shuffle(rows)
    return rows
