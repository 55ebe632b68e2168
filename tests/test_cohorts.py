import dataclasses
import math
import random
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest

from cohort_courier import SchemaError, examples
from cohort_courier.operators import balance, cohort, screening
from cohort_courier.plans import cohorts, submissions
from cohort_courier.plans.run import JobContext
from cohort_courier.plans.subsetting import write_subset
from cohort_courier.settings import Screening, Source
from cohort_courier.sources.delivery import Delivery
from cohort_courier.sources.workspace import create_small_df
from tests.support import to_multiset, read_file_records, query_duckdb, to_sorted_tuples
from tests.warehouse import make_df, make_edge_case_rows

CERTAIN, COUGH, FEVER, TEST, POSITIVE, NEGATIVE = range(1, 7)
RULES = Screening(
    start_date=date(2020, 1, 1),
    vocabulary_version="v1",
    phenotype_version="1.0",
    certain_diagnoses=(CERTAIN,),
    suggestive_diagnoses=(COUGH, FEVER),
    tests=(TEST,),
    positive_results=(POSITIVE,),
    least_days_in_care=10,
)
BEFORE = date(2019, 12, 31)
START = date(2020, 1, 1)
LATER = date(2020, 1, 11)
MEMBERS_SQL = "SELECT case_person_id AS person_id FROM control_map UNION SELECT control_person_id FROM control_map"


def test_screening_identifies_cases_and_eligible_controls(spark):
    person = make_df(spark, "person", "person_id", *zip(range(1, 11)))
    qualifying_visits = [
        (person_id, day) for person_id in range(9) for day in (START, LATER)
    ]
    visits = make_df(
        spark,
        "visit_occurrence",
        "person_id visit_start_date",
        *qualifying_visits,
        (9, START),
    )
    conditions = make_df(
        spark,
        "condition_occurrence",
        "person_id condition_concept_id condition_start_date",
        *[
            (1, CERTAIN, START),
            (2, CERTAIN, START),
            (3, COUGH, LATER),
            (3, FEVER, LATER),
        ],
        *[
            (4, COUGH, START),
            (4, COUGH, START),
            (4, FEVER, LATER),
            (5, CERTAIN, BEFORE),
            (99, CERTAIN, START),
        ],
    )
    measurements = make_df(
        spark,
        "measurement",
        "person_id measurement_concept_id value_as_concept_id measurement_date",
        *[(1, TEST, NEGATIVE, START), (1, TEST, POSITIVE, LATER)],
        *[(4, TEST, NEGATIVE, START), (5, TEST, NEGATIVE, START)],
        *[
            (6, TEST, None, START),
            (7, TEST, POSITIVE, BEFORE),
            (8, 0, POSITIVE, START),
            (9, TEST, NEGATIVE, START),
        ],
        (10, TEST, POSITIVE, START),
    )
    screened_df = screening.screen(person, visits, conditions, measurements, RULES)
    assert dict(to_sorted_tuples(screened_df.select("person_id", "evidence"))) == {
        1: "positive_test",
        2: "certain_diagnosis",
        3: "suggestive_diagnoses",
        5: None,
        6: None,
        10: "positive_test",
    }
    assert to_sorted_tuples(
        screening.compute_attrition(person, visits, conditions, measurements, RULES)
    ) == [
        ("case", "certain_diagnosis", 1),
        ("case", "positive_test", 2),
        ("case", "suggestive_diagnoses", 1),
        ("excluded", "inconclusive_diagnosis", 1),
        ("excluded", "never_tested", 2),
        ("excluded", "too_short_in_care", 1),
        ("possible_control", "no_positive_test", 2),
    ]


def test_matching_fills_as_many_slots_as_eligible_controls_allow(spark, as_if_large):
    rng = random.Random(3)
    demographics = {
        person: (
            rng.choice([1, 2]),
            rng.choice([195, 195, 200, None]),
            rng.randrange(3),
            0,
        )
        for person in range(900)
    }
    cases = {
        person
        for person in demographics
        if rng.random() < (0.6 if demographics[person][1] == 195 else 0.1)
    }
    columns = ", ".join(
        f"{name} long" for name in screening.MATCH_LEVELS["demographics"]
    )
    rows = [
        (person, "test" if person in cases else None, *demographics[person])
        for person in demographics
    ]
    screened_df = create_small_df(
        spark, rows, f"person_id long, evidence string, {columns}"
    )

    slots = to_sorted_tuples(screening.match_controls(screened_df, 2))
    assert sorted((case, slot) for case, _, slot, *_ in slots) == list(
        product(sorted(cases), (1, 2))
    )
    pairs = [
        (case, control, level)
        for case, control, _, _, level in slots
        if control is not None
    ]
    assert len({control for _, control, _ in pairs} - cases) == len(pairs)
    for case, control, level in pairs:
        num_match_keys = len(screening.MATCH_LEVELS[level])
        assert (
            demographics[case][:num_match_keys]
            == demographics[control][:num_match_keys]
        )
    requested = Counter(demographics[case][:2] for case in [*cases, *cases])
    available = Counter(
        demographics[person][:2] for person in demographics.keys() - cases
    )
    assert (
        Counter(demographics[case][:2] for case, _, _ in pairs) == requested & available
    )
    assert (
        to_sorted_tuples(screening.match_controls(screened_df.repartition(3), 2))
        == slots
    )


def test_export_uses_screening_output(spark, sample, placed, tmp_path):
    settings = placed(tables=("person",)).changed("screening", phenotype_version="7.0")
    pairs = [
        row[:2]
        for row in to_sorted_tuples(
            cohorts.select_cases_and_controls(spark, sample, settings)
        )
    ]
    export_settings = dataclasses.replace(
        settings, cohort_source=Source(settings.output.site_folder)
    )
    cohorts.export_cohort(spark, sample, export_settings)
    exported = {
        int(record["person_id"])
        for record in read_file_records(tmp_path / "delivery/DATAFILES/PERSON.csv")
    }
    assert (
        exported
        == {person for pair in pairs for person in pair if person}
        > {case for case, _ in pairs}
    )
    assert (
        read_file_records(tmp_path / "delivery/MANIFEST.csv")[0]["PHENOTYPE_VERSION"]
        == "7.0"
    )


def test_code_table_and_inline_codes_give_same_attrition(spark, sample):
    entries = to_multiset(
        query_duckdb(sample, "SELECT kind, concept_id FROM study_concept")
    )
    codes = {
        rule: tuple(code for code_kind, code in entries if code_kind == kind)
        for kind, rule in screening.CODE_KINDS.items()
    }
    table_settings = examples.SITE.changed(
        "screening", code_table="study_concept", **dict.fromkeys(codes, ())
    )
    actual = to_multiset(cohorts.screening_attrition(spark, sample, table_settings))
    assert actual == to_multiset(
        cohorts.screening_attrition(
            spark, sample, examples.SITE.changed("screening", **codes)
        )
    )
    assert {outcome for outcome, *_ in actual} == {
        "case",
        "possible_control",
        "excluded",
    }


def test_tables_without_person_id_are_filtered_by_foreign_key(spark, empty, placed):
    tables = {
        "care_site": make_df(spark, "care_site", "care_site_id", (1,), (2,), (3,)),
        "note_nlp": create_small_df(spark, [(10,), (10,), (20,)], "note_id long"),
        "provider": make_df(
            spark, "provider", "provider_id care_site_id", (5, 2), (6, 3)
        ),
        "person": make_df(
            spark, "person", "person_id provider_id care_site_id", (1, 5, 1), (2, 6, 3)
        ),
        "note": make_df(spark, "note", "note_id person_id", (10, 1), (10, 1), (20, 2)),
    }
    ctx = JobContext(spark, empty, placed()).with_tables(tables)
    members_df = create_small_df(spark, [(1,)], "person_id long")
    subset = write_subset(ctx, members_df, list(tables), "subset")
    ids = {
        name: [row[0] for row in to_sorted_tuples(df)] for name, df in subset.items()
    }
    assert ids == {
        "person": [1],
        "note": [10, 10],
        "provider": [5],
        "care_site": [1, 2],
        "note_nlp": [10, 10],
    }
    with pytest.raises(SchemaError, match="note_nlp cannot be cut"):
        write_subset(ctx, members_df, ["note_nlp"], "subset")
    with pytest.raises(SchemaError, match="cannot be cut to the cohort by provider_id"):
        write_subset(ctx, members_df, ["provider"], "subset")


def test_person_columns_setting_overrides_or_disables_cohort_filter(
    spark, empty, placed
):
    pairs_df = create_small_df(
        spark,
        [(1, 2), (1, 3), (1, None), (None, 2), (None, None)],
        "mother long, child int",
    )
    columns = {"birth": ("mother", "CHILD"), "codes": (), "odd": ("father",)}
    ctx = JobContext(spark, empty, placed().changed("tables", person_columns=columns))
    ctx = ctx.with_tables(dict.fromkeys(columns, pairs_df))
    members_df = create_small_df(spark, [(1,), (2,)], "person_id long")
    subset = write_subset(ctx, members_df, ["birth", "codes"], "subset")
    assert to_sorted_tuples(subset["birth"]) == [
        (None, 2),
        (1, None),
        (1, 2),
    ] and to_multiset(subset["codes"]) == to_multiset(pairs_df)
    with pytest.raises(SchemaError, match="father"):
        write_subset(ctx, members_df, ["odd"], "subset")


def test_cases_only_submission_contains_only_case_ids(spark, sample, placed, tmp_path):
    cohorts.export_cohort_cases_only(
        spark, sample, placed(examples.ADDED_TABLES, tables=("person", "death"))
    )
    case_ids = {
        str(person)
        for (person,) in to_multiset(
            query_duckdb(sample, "SELECT case_person_id FROM control_map")
        )
    }
    for table in ("PERSON", "DEATH", "NOTE", "CONTROL_MAP"):
        df = Delivery(spark, f"{tmp_path}/delivery").file(table).text_rows()
        exported_ids = {
            person
            for row in to_multiset(df.select(df.colRegex("`.*person_id`")))
            for person in row
        }
        assert exported_ids and exported_ids <= case_ids


def test_resumed_cohort_export_reuses_subset_and_completed_files(
    spark, odd, placed, tmp_path, monkeypatch
):
    settings = placed(tables=("person", "measurement"), parallel_tables=1)
    write_table = Delivery.write_table

    def write_or_interrupt(delivery, table, df):
        if table == "measurement":
            raise KeyboardInterrupt
        return write_table(delivery, table, df)

    def list_part_files():
        return {
            *(tmp_path / "site/subset").rglob("part-*"),
            *(tmp_path / "delivery").rglob("part-*"),
        }

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Delivery, "write_table", write_or_interrupt)
        cohorts.export_cohort(spark, odd, settings)
    completed = list_part_files()
    resumed = to_sorted_tuples(cohorts.export_cohort(spark, odd, settings))
    assert {part_file.parent.name for part_file in list_part_files() ^ completed} == {
        "MEASUREMENT.csv"
    }
    assert (
        to_sorted_tuples(cohorts.export_cohort(spark, odd, settings)) == resumed
        and not completed & list_part_files()
    )


def test_stored_subset_can_be_used_as_export_source(spark, odd, placed, tmp_path):
    settings = placed(examples.DATE_SHIFT, tables=("measurement",))
    expected = to_multiset(
        query_duckdb(
            odd, f"SELECT person_id FROM measurement WHERE person_id IN ({MEMBERS_SQL})"
        )
    )
    report = cohorts.subset_warehouse(spark, odd, settings)
    assert to_sorted_tuples(report) == [
        ("MEASUREMENT", len(make_edge_case_rows("measurement")), expected.total())
    ]
    submissions.export_date_shifted(spark, f"{tmp_path}/site/subset", settings)
    records = read_file_records(tmp_path / "delivery/DATAFILES/MEASUREMENT.csv")
    assert Counter((int(record["person_id"]),) for record in records) == expected


def test_new_subset_overwrites_stored_subset(spark, sample, placed, tmp_path):
    cohorts.subset_measurement(spark, sample, placed())
    cohorts.subset_measurement(
        spark, sample, placed().changed("cohort", include_controls=False)
    )
    expected = query_duckdb(
        sample,
        "FROM measurement WHERE person_id IN (SELECT case_person_id FROM control_map)",
    )
    assert to_multiset(
        query_duckdb(f"{tmp_path}/site/subset", "FROM measurement")
    ) == to_multiset(expected)


def test_trial_submission_contains_exactly_the_rows_of_sampled_members(
    spark, sample, placed, tmp_path
):
    report = to_sorted_tuples(
        cohorts.sample_trial_submission(spark, sample, placed(examples.TRIAL))
    )
    member_ids = {
        person for (person,) in to_multiset(query_duckdb(sample, MEMBERS_SQL)) if person
    }
    sampled_ids = {row[0] for row in report}
    assert (
        sampled_ids <= member_ids
        and abs(len(sampled_ids) - len(member_ids) / 10)
        <= 1.2 * math.sqrt(len(member_ids)) + 1
    )
    for position, table in enumerate(examples.TRIAL.tables.built_in, start=1):
        person_ids = query_duckdb(sample, f"SELECT person_id FROM {table}")[
            "person_id"
        ].to_pylist()
        expected_counts = Counter(
            person for person in person_ids if person in sampled_ids
        )
        records = read_file_records(
            tmp_path / f"delivery/DATAFILES/{table.upper()}.csv"
        )
        assert (
            Counter(int(record["person_id"]) for record in records) == expected_counts
        )
        assert Counter({row[0]: row[position] for row in report}) == expected_counts


def test_sampling_depends_only_on_person_id_and_key(spark):
    def sample_ids(count, fraction, key):
        return {
            person
            for (person,) in to_sorted_tuples(
                cohort.draw(spark.range(count).toDF("person_id"), fraction, key)
            )
        }

    large_sample = sample_ids(20_000, 0.1, "a")
    assert 1850 < len(large_sample) < 2150
    assert (
        sample_ids(500, 0.1, "a")
        == {person for person in large_sample if person < 500}
        != sample_ids(500, 0.1, "b")
    )
    assert (len(sample_ids(500, 0, "a")), len(sample_ids(500, 1, "a"))) == (0, 500)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_propensity_scores_match_reference_logistic_regression(spark, request, tables):
    warehouse = request.getfixturevalue(tables)
    training_data = query_duckdb(
        warehouse,
        f"""
        SELECT person_id, person_id IN (SELECT case_person_id FROM control_map),
            year_of_birth, gender_concept_id = 8532,
            ln(1 + (SELECT count(DISTINCT visit_occurrence_id) FROM visit_occurrence v
                    WHERE v.person_id = p.person_id)),
            ln(1 + (SELECT count(DISTINCT nullif(condition_concept_id, 0)) FROM condition_occurrence c
                    WHERE c.person_id = p.person_id))
        FROM person p WHERE person_id IN ({MEMBERS_SQL}) ORDER BY person_id""",
    )
    ids, is_case, *features = (column.to_pylist() for column in training_data.columns)
    raw = np.array(features, dtype=float).T
    design = np.column_stack(
        [
            np.ones(len(ids)),
            (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1).clip(min=1e-12),
        ]
    )
    design[:, 1:][:, np.ptp(raw, axis=0) == 0] = 0
    weights = np.zeros(5)
    ridge = np.diag([0, 0.01, 0.01, 0.01, 0.01])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * scores * (1 - scores)) @ design / len(ids) + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (scores - is_case) / len(ids) + ridge @ weights
        )

    actual = to_sorted_tuples(cohorts.case_propensity(spark, warehouse))
    assert [row[:2] for row in actual] == list(zip(ids, is_case))
    assert [row[2] for row in actual] == pytest.approx(scores, abs=1e-7)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([True], 1.0), ([False, False], 0.0), ([True] + [False] * 6, 1 / 7)],
)
def test_propensity_score_equals_case_rate_for_constant_features(spark, labels, score):
    rows = [(person, is_case, 0.1) for person, is_case in enumerate(labels)]
    features_df = create_small_df(
        spark, rows, "person_id long, is_case boolean, same double"
    )
    assert [
        row[2]
        for row in to_sorted_tuples(balance.estimate_propensity_scores(features_df))
    ] == pytest.approx([score] * len(labels))
