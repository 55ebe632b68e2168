"""Delivery statistics, computed from the written files rather than from the export that produced them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from cohort_courier.functions.text import quoted
from cohort_courier.operators.cohort import person_columns
from cohort_courier.operators.tables import report_per_table, union_all
from cohort_courier.session import run_in_parallel
from cohort_courier.sources.delimited import DOUBLED
from cohort_courier.sources.delivery import DATA_COUNTS, MANIFEST, Delivery, data_path
from cohort_courier.sources.workspace import create_small_df


def build_file_inventory(delivery: Delivery) -> DataFrame:
    """Return each file's path, header, record count and declared count."""
    spark = delivery.spark
    tables = delivery.tables()
    declared = delivery.declared_counts()
    files = [delivery.file(table) for table in tables]
    metadata = {
        name: text
        for name in (MANIFEST, DATA_COUNTS)
        if (text := delivery.top_file(name))
    }
    data_files = [
        (i, data_path(table), files[i].header, 0, declared.get(table))
        for i, table in enumerate(tables)
    ]
    metadata_files = [
        (None, name, text.split("\n")[0], len(DOUBLED.fields(text)) - 1, None)
        for name, text in metadata.items()
    ]
    schema = "file_no int, path string, header string, record_count long, declared_count long"
    inventory = create_small_df(spark, data_files + metadata_files, schema)
    if not files:
        return inventory.drop("file_no")

    records = run_in_parallel(
        spark,
        lambda i: files[i].record_marks().selectExpr(f"{i} AS file_no"),
        range(len(files)),
    )
    return inventory.join(
        union_all(records).groupBy("file_no").count(), "file_no", "left"
    ).selectExpr(
        "path",
        "header",
        "coalesce(count, record_count) AS record_count",
        "declared_count",
    )


def read_delivery_as_text(
    delivery: Delivery, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read each table's file with every column as a string."""
    tables = list(tables)
    return dict(
        zip(
            tables,
            run_in_parallel(
                delivery.spark, lambda table: delivery.file(table).text_rows(), tables
            ),
        )
    )


def count_people_in_files(
    delivery: Delivery,
    tables: Iterable[str],
    extra_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Count the records and distinct people in each file; `person_count` is null without a person id column.

    `extra_columns` lists, per table, additional person id columns that cannot be detected by name.
    """

    def count_people(table: str, df: DataFrame) -> DataFrame:
        id_column_names = {
            name.lower()
            for name in (*person_columns(df), *(extra_columns or {}).get(table, ()))
        }
        if not (
            id_columns := [
                quoted(name) for name in df.columns if name.lower() in id_column_names
            ]
        ):
            return df.selectExpr(
                "count(1) AS record_count", "CAST(NULL AS bigint) AS person_count"
            )
        person_ids = df.selectExpr(
            f"posexplode(array({', '.join(id_columns)})) AS (place, person)"
        )
        return person_ids.selectExpr(
            "count_if(place = 0) AS record_count",
            "count(DISTINCT person) AS person_count",
        )

    return report_per_table(read_delivery_as_text(delivery, tables), count_people)
