"""Compare approximate aggregates and model predictions with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohort_courier.operators.profiles import (
    estimate_person_counts,
    compute_value_quantiles,
)
from cohort_courier.operators.units import predict_units
from cohort_courier.plans import quality
from tests.support import to_multiset, query_duckdb, to_sorted_tuples
from tests.warehouse import make_df

MEASUREMENT_COLUMNS = (
    "measurement_id measurement_concept_id value_as_number unit_concept_id"
)


def test_person_count_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    events = spark.range(1, 2**18).selectExpr(
        "'T' AS table_name",
        "CAST(length(bin(id)) AS long) AS concept_id",
        "id AS person_id",
    )
    baseline = to_sorted_tuples(estimate_person_counts(events))
    assert [row[1:3] for row in baseline] == [
        (None, 2**18 - 1),
        *((bits, 2 ** (bits - 1)) for bits in range(1, 19)),
    ]
    assert all(
        abs(estimate - exact) <= max(3, 0.05 * exact)
        for _, _, exact, estimate in baseline
    )
    duplicated = to_sorted_tuples(
        estimate_person_counts(
            events.union(events).orderBy(F.hash("person_id")).coalesce(1)
        )
    )
    assert duplicated == [
        (table, concept, 2 * row_count, estimate)
        for table, concept, row_count, estimate in baseline
    ]


def test_approx_person_counts_are_exact_for_edge_case_rows(spark, odd):
    actual_df = (
        quality.approx_person_counts(spark, odd)
        .filter("table_name = 'OBSERVATION'")
        .drop("table_name")
    )
    exact_sql = "SELECT observation_concept_id, count(*), count(DISTINCT person_id) FROM observation GROUP BY ROLLUP (1)"
    assert to_multiset(actual_df) == to_multiset(query_duckdb(odd, exact_sql))


def test_quantiles_are_within_rank_tolerance_and_ignore_non_finite_values(spark):
    rng = random.Random(2)
    sizes = (1, 2, 3, 50, 101, 60_000)
    rows = [
        (0, size, round(rng.lognormvariate(0, 2), 2), None)
        for size in sizes
        for _ in range(size)
    ]
    rows += [
        (0, 3, value, 0)
        for value in (-1e300, -0.0, math.nan, math.inf, -math.inf, None)
    ] + [(0, 9, math.nan, 1)]
    groups = defaultdict(list)
    for _, concept, value, unit in rows:
        if value is not None and math.isfinite(value):
            groups[concept, unit].append(value)

    actual = to_sorted_tuples(
        compute_value_quantiles(
            make_df(spark, "measurement", MEASUREMENT_COLUMNS, *rows).repartition(16)
        )
    )
    assert {row[:2] for row in actual} == groups.keys()
    for concept, unit, count, min_value, *quantiles, max_value in actual:
        values = sorted(groups[concept, unit])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, value in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_predict_units_recovers_held_out_units(spark, sample):
    separable_concepts_sql = """
        SELECT measurement_concept_id FROM (
            SELECT measurement_concept_id, median(value_as_number) AS middle FROM measurement
            WHERE unit_concept_id <> 0 AND isfinite(value_as_number) GROUP BY 1, unit_concept_id
        ) GROUP BY 1 HAVING count(*) = 2 AND min(middle) > 0 AND max(middle) >= 5 * min(middle)"""
    labeled = query_duckdb(
        sample,
        f"""SELECT measurement_concept_id, value_as_number, unit_concept_id FROM measurement
        WHERE unit_concept_id <> 0 AND isfinite(value_as_number) AND measurement_concept_id IN ({separable_concepts_sql})""",
    )
    ground_truth = sorted(to_multiset(labeled).elements())
    holdout_ids = set(
        random.Random(4).sample(range(len(ground_truth)), len(ground_truth) // 5)
    )
    rows = [
        (i, concept, value, None if i in holdout_ids else unit)
        for i, (concept, value, unit) in enumerate(ground_truth)
    ]
    predictions = to_sorted_tuples(
        predict_units(make_df(spark, "measurement", MEASUREMENT_COLUMNS, *rows))
    )
    correct_ids = {i for i, *_, unit in predictions if unit == ground_truth[i][2]}
    assert len(holdout_ids) > 200
    assert len(correct_ids & holdout_ids) >= 0.95 * len(holdout_ids)
    assert len(correct_ids - holdout_ids) >= 0.97 * (
        len(ground_truth) - len(holdout_ids)
    )


@pytest.mark.parametrize(
    ("value", "unit"),
    [(-5.0, 7), (0.0, 7), (5e-324, 7), (9.0, 7), (300.0, 8), (1e308, 8)],
)
def test_predict_units_assigns_nearest_unit_to_outliers(spark, value, unit):
    labeled = [(1, 1, 1.0, 7), (2, 1, 1000.0, 8), (2, 1, 1000.0, 8)]
    edge_cases = [
        (4, 2, 1.0, None),
        (5, 0, 1.0, 7),
        (6, 1, math.nan, 7),
        (7, 1, None, 7),
    ]
    actual = to_sorted_tuples(
        predict_units(
            make_df(
                spark,
                "measurement",
                MEASUREMENT_COLUMNS,
                *labeled,
                (3, 1, value, 0),
                *edge_cases,
            )
        )
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        (1, 7, 7),
        (2, 8, 8),
        (2, 8, 8),
        (3, None, unit),
        (4, None, None),
    ]
