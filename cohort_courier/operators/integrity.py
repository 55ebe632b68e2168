"""Key uniqueness, referential integrity and date checks that catch errors before the receiver does."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    posexplode,
    to_date,
    when,
    year,
)

from cohort_courier.functions.hashing import row_digest
from cohort_courier.functions.text import quoted, trimmed_or_null
from cohort_courier.functions.times import (
    timestamp_from_date_and_seconds,
    parse_clock_seconds,
    apply_bad_time_policy,
)
from cohort_courier.model import EVENT_TABLES
from cohort_courier.operators.id_sets import IdSet
from cohort_courier.operators.lookup import Lookup
from cohort_courier.operators.tables import (
    with_table_name,
    union_event_tables,
    union_all,
)
from cohort_courier.session import run_in_parallel
from cohort_courier.settings import BadTimePolicy
from cohort_courier.sources.workspace import materialise, create_small_df

# Maps each table to its foreign key columns and the tables they reference.
_EVENT_FOREIGN_KEYS = {"person_id": "person", "provider_id": "provider"}
FOREIGN_KEYS = {
    "person": {"provider_id": "provider", "location_id": "location"},
    **{
        table: _EVENT_FOREIGN_KEYS | {"visit_occurrence_id": "visit_occurrence"}
        for table in EVENT_TABLES
    },
    "visit_occurrence": _EVENT_FOREIGN_KEYS
    | {"preceding_visit_occurrence_id": "visit_occurrence"},
}


def find_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate ids with their row count and number of distinct row versions.

    Only ids and row digests are shuffled. Duplicate ids are found first, which usually avoids hashing most rows.
    """

    def count_versions(name: str) -> DataFrame:
        df, key = tables[name], f"{name}_id"
        duplicate_ids = IdSet.repeated_in(df, key)
        digest = f"{row_digest(df.dtypes)} AS digest"
        if duplicate_ids.fits_broadcast:
            duplicates = duplicate_ids.matching(df).selectExpr(key, digest)
        else:
            duplicates = duplicate_ids.matching(df.selectExpr(key, digest))
        return with_table_name(
            name,
            duplicates.groupBy(col(key).alias("row_id"), "digest").agg(
                count("*").alias("copies")
            ),
        )

    spark = next(iter(tables.values())).sparkSession
    return (
        union_all(run_in_parallel(spark, count_versions, tables))
        .groupBy("table_name", "row_id")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def count_orphaned_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and orphaned references for each column in FOREIGN_KEYS.

    Each table is read once. Foreign and primary keys are matched in one aggregation instead of joins,
    so partial aggregation reduces a skewed person or visit to one row per task before the shuffle. Tables
    are encoded as integers: `target` is the referenced table and `referrer` is the referencing table.
    """
    targets = sorted(
        {
            target
            for references in FOREIGN_KEYS.values()
            for target in references.values()
        }
    )
    foreign_keys = [
        (table, column, target)
        for table, columns in FOREIGN_KEYS.items()
        for column, target in columns.items()
    ]
    referrers = {table: index for index, table in enumerate(FOREIGN_KEYS)}

    def unpivot_keys(table: str) -> DataFrame:
        """Unpivot the table's keys into (target, id, referrer) rows. Primary keys have a null `referrer`."""
        fk_specs = [
            (targets.index(target), column, referrers[table])
            for column, target in FOREIGN_KEYS.get(table, {}).items()
        ]
        pk_specs = (
            [(targets.index(table), f"{table}_id", "NULL")] if table in targets else []
        )
        values = [
            f"{target}, CAST({column} AS long), CAST({referrer} AS int)"
            for target, column, referrer in fk_specs + pk_specs
        ]
        return tables[table].selectExpr(
            f"stack({len(values)}, {', '.join(values)}) AS (target, id, referrer)"
        )

    counts_by_referrer = array(
        *(count_if(col("referrer") == index) for index in referrers.values())
    )
    reference_counts = (
        union_all(map(unpivot_keys, dict.fromkeys([*FOREIGN_KEYS, *targets])))
        .groupBy("target", "id")
        .agg(F.max(isnull("referrer")).alias("known"), counts_by_referrer.alias("rows"))
        .withColumn("orphan", expr("id IS NOT NULL AND NOT known"))
        .select("target", "id", "orphan", posexplode("rows").alias("referrer", "rows"))
        .filter("rows > 0")
        .groupBy("referrer", "target")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(rows) FILTER (WHERE id IS NULL)").alias("null_count"),
            expr("sum(rows) FILTER (WHERE orphan)").alias("orphan_count"),
            count_if("orphan").alias("orphan_ids"),
        )
    )
    foreign_keys_df = create_small_df(
        reference_counts.sparkSession,
        [
            (referrers[table], targets.index(target), table.upper(), column)
            for table, column, target in foreign_keys
        ],
        "referrer int, target int, table_name string, column_name string",
    )
    return (
        foreign_keys_df.join(reference_counts, ["referrer", "target"], "left")
        .drop("referrer", "target")
        .fillna(0)
    )


def count_date_violations(
    tables: Mapping[str, DataFrame], person: DataFrame, run_date: date
) -> DataFrame:
    """Count events per table dated before birth, after the run, or inconsistently with their timestamp or end date.

    Events are pre-aggregated by person and year to avoid skew in the join to birth years.
    """
    checks = {
        "after_run": col("event_date") > lit(run_date),
        "time_mismatch": to_date("event_time") != col("event_date"),
        "end_before_start": col("end_date") < col("event_date"),
    }
    violation_counts = (
        union_event_tables(tables)
        .groupBy("table_name", "person_id", year("event_date").alias("year"))
        .agg(
            count("*").alias("rows"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .join(person.select("person_id", "year_of_birth"), "person_id", "left")
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(rows) FILTER (WHERE year < year_of_birth)").alias("before_birth"),
            *(F.sum(name).alias(name) for name in checks),
        )
    )
    tables_df = create_small_df(
        person.sparkSession,
        [(name.upper(), EVENT_TABLES[name].end_date is not None) for name in tables],
        "table_name string, has_end boolean",
    )
    counts = tables_df.join(violation_counts, "table_name", "left").fillna(0)
    return counts.withColumn(
        "end_before_start", when(col("has_end"), col("end_before_start"))
    ).drop("has_end")


def find_events_after_death(
    events: DataFrame, deaths: DataFrame, grace_days: int
) -> DataFrame:
    """Summarise the unioned events dated more than `grace_days` after death, per table and person.

    If a person has multiple death dates, the latest is used.
    """
    death_lookup = Lookup.stored(
        deaths.groupBy("person_id").agg(F.max("death_date").alias("death_date")),
        "person_id",
    )
    return (
        death_lookup.attach(
            events.select("table_name", "person_id", "event_date"), "inner"
        )
        .filter(datediff("event_date", "death_date") > grace_days)
        .groupBy("table_name", "person_id", "death_date")
        .agg(count("*").alias("row_count"), F.max("event_date").alias("last_date"))
    )


def find_visit_mismatches(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the unioned events whose visit exists but belongs to another person or doesn't cover the event date.

    A visit may have many versions and many events, so a direct join could explode. Instead, both sides are
    aggregated to at most one row per visit, person and start or event date, then compared with window functions.
    """
    keys = ["visit_occurrence_id", "person_id", "event_date"]
    linked_events = events.filter("visit_occurrence_id IS NOT NULL")
    end = coalesce("visit_end_date", lit(date.max))
    visit_starts = visits.select(
        *keys[:2], col("visit_start_date").alias("event_date"), end.alias("end")
    )
    timeline = (
        visit_starts.unionByName(
            linked_events.select(*keys, lit(True).alias("has_events")),
            allowMissingColumns=True,
        )
        .groupBy(keys)
        .agg(F.max("end").alias("end"), F.max("has_events").alias("has_events"))
    )
    visit_window = Window.partitionBy(keys[:2]).orderBy("event_date")
    running_max_end = F.max("end").over(
        visit_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    max_end = F.max("end").over(
        visit_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_covered = (running_max_end >= col("event_date")).eqNullSafe(True)
    problem = when(max_end.isNull(), "other_person").when(~is_covered, "outside_visit")
    invalid_days = (
        timeline.withColumn("problem", problem)
        .filter("has_events AND problem IS NOT NULL")
        .select(*keys, "problem")
    )

    known_visit_days = IdSet.of(visits, "visit_occurrence_id").matching(
        materialise(invalid_days, "faulty-days")
    )
    mismatches = Lookup(known_visit_days, *keys).attach(linked_events, "inner")
    return mismatches.select(
        "table_name",
        "row_id",
        "person_id",
        "visit_occurrence_id",
        "event_date",
        "problem",
    )


def with_clock_time(
    df: DataFrame,
    date_col: str,
    time_col: str,
    output_col: str,
    on_bad_time: BadTimePolicy,
) -> DataFrame:
    """Add the timestamp `output_col` from a date and a time string, plus a `status` of ok, missing or malformed."""
    timestamp = apply_bad_time_policy(
        timestamp_from_date_and_seconds(
            quoted(date_col), parse_clock_seconds("_clock")
        ),
        "_clock",
        time_col,
        on_bad_time,
    )
    status = f"CASE WHEN _clock IS NULL THEN 'missing' WHEN {quoted(output_col)} IS NULL THEN 'malformed' ELSE 'ok' END"
    return (
        df.withColumn("_clock", expr(trimmed_or_null(quoted(time_col))))
        .withColumn(output_col, expr(timestamp))
        .withColumn("status", expr(status))
        .drop("_clock")
    )
