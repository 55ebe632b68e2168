"""Predict the unit of a laboratory result from the magnitude of its value.

Units of the same test differ by a constant factor, so values are binned on a log scale. Results with
a known unit cast distance-weighted votes in their own and neighbouring bins. A bin without votes uses
the nearest bin that has some. The model has one row per test and bin, regardless of the training set size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    last,
    lit,
    log2,
    nullif,
    struct,
    when,
)

from cohort_courier.model import UNMAPPED
from cohort_courier.operators.lookup import Lookup
from cohort_courier.operators.profiles import is_finite
from cohort_courier.sources.workspace import materialise

_BINS_PER_DOUBLING = 4
# Vote weight by distance in bins.
_VOTE_WEIGHTS = {-2: 1, -1: 4, 0: 16, 1: 4, 2: 1}
# Offset that makes the base-2 logarithm of every positive double positive.
_CONCEPT_COLUMN = 1075

_TEST = "measurement_concept_id"


def predict_units(measurements: DataFrame) -> DataFrame:
    """Return the mapped, finite results with their `known_unit`, if any, and their `predicted_unit`."""
    results = measurements.filter(
        (col(_TEST) != UNMAPPED) & is_finite(col("value_as_number"))
    ).select(
        "measurement_id",
        _TEST,
        "value_as_number",
        nullif(col("unit_concept_id"), lit(UNMAPPED)).alias("known_unit"),
        _log_bin(col("value_as_number")).alias("bin"),
    )
    return (
        Lookup(materialise(_fit_unit_model(results), "units"), _TEST, "bin")
        .attach(results)
        .drop("bin")
    )


def _log_bin(value: Column) -> Column:
    """Return a log-scale bin index that increases with the value and has the same sign (0 for zero)."""
    magnitude_bin = floor((log2(F.abs(value)) + _CONCEPT_COLUMN) * _BINS_PER_DOUBLING)
    return when(value > 0, magnitude_bin).when(value < 0, -magnitude_bin).otherwise(0)


def _fit_unit_model(results: DataFrame) -> DataFrame:
    weight_map = create_map(
        *(lit(number) for pair in _VOTE_WEIGHTS.items() for number in pair)
    )
    votes = (
        results.groupBy(_TEST, "bin", "known_unit")
        .count()
        .repartition(_TEST)
        .select("*", explode(weight_map).alias("distance", "weight"))
        .groupBy(_TEST, (col("bin") + col("distance")).alias("bin"), "known_unit")
        .agg(F.sum(col("count") * col("weight")).alias("votes"))
    )
    candidate = when(
        col("known_unit").isNotNull(), struct("votes", "known_unit", "bin")
    )
    top_units = votes.groupBy(_TEST, "bin").agg(F.max(candidate).alias("winner"))
    below, above = (
        last("winner", ignorenulls=True).over(
            Window.partitionBy(_TEST).orderBy(direction("bin"))
        )
        for direction in (asc, desc)
    )
    above_is_nearer = expr("below IS NULL OR above.bin - bin < bin - below.bin")
    unit = when(above_is_nearer, col("above.known_unit")).otherwise(
        col("below.known_unit")
    )
    return top_units.withColumns({"below": below, "above": above}).select(
        _TEST, "bin", unit.alias("predicted_unit")
    )
