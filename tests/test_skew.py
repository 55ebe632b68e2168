"""Data skew tests: a hot key with a third of all rows must not change results or overload a task."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id

from cohort_courier import examples
from cohort_courier.functions.running import with_exclusive_running_total
from cohort_courier.model import EVENT_TABLES
from cohort_courier.operators import lookup
from cohort_courier.operators.derived import derive_condition_eras, derive_drug_eras
from cohort_courier.operators.id_sets import IdSet, id_counts
from cohort_courier.operators.integrity import find_duplicate_ids
from cohort_courier.operators.lookup import Lookup, find_hot_slots, sample_by_file
from cohort_courier.operators.quarantine import classify_distinct_rows, triage
from cohort_courier.plans.exporting import plan_table
from cohort_courier.plans.run import JobContext
from cohort_courier.sources.workspace import create_small_df
from tests.support import (
    to_multiset,
    get_physical_plan,
    shuffled_schemas,
    to_sorted_tuples,
)
from tests.warehouse import make_df


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows are identical and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 42 WHEN id % 100 = 1 THEN NULL ELSE id END"
    return spark.range(0, 30_000, 1, 24).selectExpr(
        f"{key_expr} % 7 AS payload", f"{key_expr} AS person_id"
    )


@pytest.fixture
def people(spark):
    return spark.range(0, 30_000, 2).selectExpr(
        "CAST(id AS int) AS person_id", "concat('p', id) AS name"
    )


@pytest.mark.parametrize("broadcasts", ["10MB", "-1"])
def test_lookup_matches_plain_join(facts, people, configure, broadcasts):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    person_lookup = Lookup(people, "person_id")
    person_ids = IdSet.of(people, "person_id")
    results = {
        "left": person_lookup.attach(facts),
        "inner": person_lookup.attach(facts, "inner"),
        "left_semi": person_ids.matching(facts),
        "left_anti": person_ids.missing(facts),
    }
    for join_type, result_df in results.items():
        assert result_df.columns[:2] == facts.columns
        assert to_multiset(result_df) == to_multiset(
            facts.join(people, "person_id", join_type).select(result_df.columns)
        )


@pytest.mark.parametrize("kind", ["bigint", "decimal(20, 0)", "string"])
def test_id_set_handles_negative_boundary_and_duplicate_ids_across_types(spark, kind):
    counts_by_id = {
        -(2**63): 2,
        -65: 1,
        -1: 3,
        0: 1,
        63: 2,
        64: 4,
        65: 1,
        128: 1,
        2**63 - 1: 1,
        None: 2,
    }
    df = create_small_df(
        spark,
        [(key,) for key, count in counts_by_id.items() for _ in range(count)],
        "id long",
    )
    df = df.selectExpr(f"CAST(id AS {kind}) AS id")

    def collect_ids(result_df):
        return {
            key for (key,) in to_multiset(result_df.selectExpr("CAST(id AS bigint)"))
        }

    probe_df = spark.range(-70, 140).selectExpr(f"CAST(id AS {kind}) AS id")
    assert collect_ids(IdSet.of(df, "id").matching(probe_df)) == {
        -65,
        -1,
        0,
        63,
        64,
        65,
        128,
    }
    assert collect_ids(IdSet.of(df, "id").missing(df)) == {None}
    assert collect_ids(IdSet.repeated_in(df, "id").matching(df)) - {65} == {
        -(2**63),
        -1,
        63,
        64,
    }
    assert to_sorted_tuples(id_counts(df, "id", nulls="id IS NULL"))[0][:3] == (
        sum(counts_by_id.values()),
        2,
        len(counts_by_id) - 1,
    )


@pytest.mark.parametrize(("own_limit", "threshold"), [(1_000_000, "1kb"), (1000, "1M")])
def test_lookup_broadcast_uses_higher_of_own_and_spark_thresholds(
    facts, people, monkeypatch, configure, own_limit, threshold
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", own_limit)
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert "Exchange hashpartitioning" not in get_physical_plan(
        Lookup(people, "person_id").attach(facts)
    )
    for make_lookup in (Lookup, Lookup.stored):
        assert make_lookup(people, "person_id").fits_broadcast
        assert not make_lookup(
            people.withColumn("name", repeat("name", 20)), "person_id"
        ).fits_broadcast


def test_uses_sort_merge_join_only_for_large_lookup_partitions(
    facts, people, as_if_large, monkeypatch
):
    hash_join_df = Lookup(people, "person_id").attach(facts)
    monkeypatch.setattr(lookup, "_HASH_TABLE_BYTES", 1000)
    sort_merge_df = Lookup(people, "person_id").attach(facts)
    assert "ShuffledHashJoin" in get_physical_plan(
        hash_join_df
    ) and "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert to_multiset(hash_join_df) == to_multiset(sort_merge_df)


def test_lookup_distributes_hot_key_across_partitions(facts, people, as_if_large):
    def max_matched_share(df):
        partition_counts = [
            count
            for _, count in df.groupBy(spark_partition_id())
            .agg(F.count("name"))
            .collect()
        ]
        return max(partition_counts) / sum(partition_counts)

    assert max_matched_share(facts.join(people, "person_id", "left")) > 0.5
    assert max_matched_share(Lookup(people, "person_id").attach(facts)) < 0.25


def max_partition_share(df):
    partition_counts = to_multiset(
        df.withColumn("task", spark_partition_id()).toArrow().select(["task"])
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.fixture
def notes(spark):
    """Return a skewed note table where a third of the rows share one note_id and person_id but differ in content."""
    return spark.range(0, 30_000, 1, 24).selectExpr(
        *(
            f"IF(id % 3 = 0, 42, id) AS {key_col}"
            for key_col in ("note_id", "person_id")
        ),
        "date_from_unix_date(int(id)) AS note_date",
        *(
            f"sha2(string(id), 256) AS {text_col}"
            for text_col in ("note_title", "note_text")
        ),
        *(
            f"id AS {id_col}"
            for id_col in ("note_class_concept_id", "visit_occurrence_id")
        ),
    )


def test_finds_duplicate_ids_without_shuffling_text_columns(notes, as_if_large):
    report_df = find_duplicate_ids({"note": notes})
    assert shuffled_schemas(report_df) and not [
        schema for schema in shuffled_schemas(report_df) if "note_t" in schema
    ]
    assert to_sorted_tuples(report_df) == [("NOTE", 42, 10_000, 10_000)]


def test_triage_shuffles_full_rows_once_and_distributes_hot_key(
    spark, notes, as_if_large
):
    event_table = EVENT_TABLES["observation"]
    person_df = spark.range(30_000).toDF("person_id")
    events_df = notes.withColumnsRenamed(
        {"note_id": event_table.id, "note_date": event_table.date}
    )
    classified_df = classify_distinct_rows(
        events_df, event_table, IdSet.of(person_df, "person_id"), lit(False)
    )
    assert sum("note_text" in schema for schema in shuffled_schemas(classified_df)) == 1
    assert max_partition_share(classified_df) < 0.15

    valid_df, quarantined_df = triage(events_df, event_table, person_df, date.max)
    assert "Exchange" not in get_physical_plan(valid_df) + get_physical_plan(
        quarantined_df
    ) and "PartitionFilters: [isnotnull(status" in get_physical_plan(valid_df)
    assert to_multiset(valid_df.union(quarantined_df).select("status")) == {
        ("exported",): 20_000,
        ("conflicting_id",): 10_000,
    }


@pytest.mark.parametrize(
    ("settings", "table"),
    [
        (examples.NOTES, "note"),
        (examples.ADDED_TABLES, "note"),
        (examples.NOTE_TERMS, "note_nlp"),
    ],
)
def test_custom_sql_distributes_hot_key_with_aqe_skew_join(
    spark, empty, notes, as_if_large, configure, settings, table
):
    # Lower the AQE size thresholds so these small tables trigger skew handling.
    size_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure(
        {"spark.sql.shuffle.partitions": "32"}
        | {f"spark.sql.adaptive.{key}": "8k" for key in size_keys}
    )
    uniform_df = spark.range(30_000).selectExpr(
        "id AS person_id", "id AS note_id", "'fever' AS lexical_variant"
    )
    ctx = JobContext(spark, empty, settings).with_tables(
        {"note": notes, "pre_cohort": uniform_df, "note_nlp": uniform_df}
    )
    assert max_partition_share(plan_table(ctx, table).rows) < 0.1
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    assert max_partition_share(plan_table(ctx, table).rows) > 0.33


def test_detects_hot_keys_from_fact_keys_without_scanning_facts(
    spark, facts, as_if_large
):
    person_lookup = Lookup(
        spark.range(30_000).selectExpr("id AS person_id", "-id AS detail"), "person_id"
    )
    unreadable_df = facts.withColumn(
        "person_id", expr("IF(person_id > 0, raise_error('read'), person_id)")
    )
    assert "_salt" in get_physical_plan(
        person_lookup.attach(unreadable_df, fact_keys=facts.select("person_id"))
    )
    assert to_multiset(
        person_lookup.attach(facts, fact_keys=facts.limit(0))
    ) == to_multiset(person_lookup.attach(facts))


def test_uniform_keys_have_no_hot_slots(spark):
    assert (
        find_hot_slots(spark.range(50_000), ["id"])
        == find_hot_slots(spark.range(0), ["id"])
        == {}
    )


def test_running_total_accumulates_across_blocks(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS half", "id DIV 30 AS block")
    totals_df = with_exclusive_running_total(
        df, "before", col("id"), "half", "block", ["id"]
    ).select("id", "before")
    assert to_sorted_tuples(totals_df) == [
        (i, sum(range(i % 2, i, 2))) for i in range(200)
    ]


def test_file_sampling_finds_hot_key_without_reading_unsampled_files(
    spark, facts, tmp_path
):
    facts.write.parquet(f"{tmp_path}/facts")
    parquet_df = spark.read.parquet(f"{tmp_path}/facts")
    sampled_names = {
        name
        for (name,) in to_multiset(
            sample_by_file(parquet_df, files=12).select("_metadata.file_name")
        )
    }
    unsampled_paths = [
        path
        for path in tmp_path.glob("facts/*.parquet")
        if path.name not in sampled_names
    ]
    for path in unsampled_paths:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(bytes(path.stat().st_size))
    hot_slots = find_hot_slots(sample_by_file(parquet_df, files=12), ["person_id"])
    assert (
        unsampled_paths
        and len(hot_slots) == 1
        and hot_slots.keys() == find_hot_slots(facts, ["person_id"]).keys()
    )


def test_file_sampling_retains_oversized_files_and_rows_without_file_metadata(
    spark, facts, tmp_path
):
    facts.repartition(24, "person_id").write.parquet(f"{tmp_path}/facts")
    parquet_df = spark.read.parquet(f"{tmp_path}/facts")
    ((hot_file_bytes,),) = to_multiset(
        parquet_df.filter("person_id = 42").select("_metadata.file_size")
    )
    assert (
        sample_by_file(parquet_df, files=0, outsize=hot_file_bytes)
        .filter("person_id = 42")
        .count()
        == 10_000
    )
    for df in (
        facts,
        parquet_df.union(parquet_df),
        parquet_df.groupBy("person_id").count(),
    ):
        assert sample_by_file(df, files=1).count() == df.count()


def reference_eras(events):
    eras_by_key = defaultdict(list)
    for event_id, person_id, concept_id, start, end in sorted(
        events, key=lambda event: event[3]
    ):
        days = {
            start + timedelta(offset)
            for offset in range(max(((end or start) - start).days, 0) + 1)
        }
        eras = eras_by_key[person_id, concept_id]
        if not eras or (start - max(eras[-1][1])).days > 30:
            eras.append((set(), set()))
        eras[-1][0].add(event_id)
        eras[-1][1].update(days)
    return sorted(
        (
            min(ids),
            person_id,
            concept_id,
            min(days),
            max(days),
            len(ids),
            (max(days) - min(days)).days + 1 - len(days),
        )
        for (person_id, concept_id), eras in eras_by_key.items()
        for ids, days in eras
        if concept_id
    )


def test_eras_match_reference_with_skewed_keys_and_duplicate_event_ids(
    spark, as_if_large
):
    rng, events = random.Random(11), []
    for i in range(1500):
        person_id, concept_id = (
            (1, 1) if i % 3 == 0 else (rng.randrange(2, 60), rng.randrange(3))
        )
        start = date(2000, 1, 1) + timedelta(
            rng.randrange(12_000 if person_id == 1 else 300)
        )
        end = rng.choice(
            [None, *(start + timedelta(days) for days in (-4, 0, 1, 9, 70))]
        )
        events.append((rng.randrange(25), person_id, concept_id, start, end))
    expected = reference_eras(events)

    columns = "drug_exposure_id person_id drug_concept_id drug_exposure_start_date drug_exposure_end_date"
    assert (
        to_sorted_tuples(
            derive_drug_eras(
                make_df(spark, "drug_exposure", columns, *events, *events[:99])
            )
        )
        == expected
    )
    columns = "condition_occurrence_id person_id condition_concept_id condition_start_date condition_end_date"
    conditions_df = make_df(spark, "condition_occurrence", columns, *events)
    assert to_sorted_tuples(derive_condition_eras(conditions_df)) == [
        era[:-1] for era in expected
    ]
