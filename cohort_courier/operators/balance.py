"""Covariate balance and propensity scores for cases and controls."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    exp,
    inline,
    lit,
    log1p,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from cohort_courier import model
from cohort_courier.operators.cohort import get_member_roles
from cohort_courier.sources.workspace import materialise


def build_cohort_features(
    control_map: DataFrame, person: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return `is_case`, `year_of_birth`, `female` and the `visits` count for each cohort member found in `person`."""
    female = (col("gender_concept_id") == model.FEMALE).cast("long").alias("female")
    members = get_member_roles(control_map).join(
        person.select("person_id", "year_of_birth", female), "person_id"
    )
    return _with_distinct_count(members, visits, "visit_occurrence_id", "visits")


def standardised_mean_differences(features: DataFrame) -> DataFrame:
    """Compute each feature's difference between case and control means, divided by the pooled standard deviation."""

    def summarise_feature(name: str) -> Column:
        cases = when(col("is_case"), col(name))
        controls = when(~col("is_case"), col(name))
        pooled_stddev = sqrt((var_samp(cases) + var_samp(controls)) / 2)
        return struct(
            lit(name).alias("feature"),
            count(cases).alias("case_count"),
            count(controls).alias("control_count"),
            avg(cases).alias("case_mean"),
            avg(controls).alias("control_mean"),
            try_divide(avg(cases) - avg(controls), pooled_stddev).alias(
                "standardised_difference"
            ),
        )

    return features.agg(
        array(*map(summarise_feature, _feature_names(features))).alias("all")
    ).select(inline("all"))


def build_propensity_features(features: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add each member's distinct diagnosis count, then apply log1p to the visit and diagnosis counts."""
    mapped_conditions = conditions.filter(col("condition_concept_id") != model.UNMAPPED)
    with_counts = _with_distinct_count(
        features, mapped_conditions, "condition_concept_id", "diagnoses"
    )
    return with_counts.withColumns(
        {name: log1p(name) for name in ("visits", "diagnoses")}
    )


def estimate_propensity_scores(
    features: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Estimate each member's probability of being a case using logistic regression on standardised features.

    The fit minimises the mean log loss plus `l2_penalty` times the sum of the squared weights.
    """
    features = materialise(features, "features")
    cols = _feature_names(features)
    label_range, means, stddevs = features.agg(
        struct(F.min("is_case"), F.max("is_case")),
        array(*map(avg, cols)),
        array(*map(stddev_samp, cols)),
    ).first()
    if label_range[0] == label_range[1]:
        return features.select(
            "person_id", "is_case", col("is_case").cast("double").alias("score")
        )

    scaled = features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(cols, means, stddevs)
        }
    )
    training_data = VectorAssembler(inputCols=cols, outputCol="features").transform(
        scaled
    )
    # Spark's L2 penalty is regParam / 2 times the sum of the squared weights.
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-12, maxIter=200
    )
    lr_model = estimator.fit(
        training_data.select("features", col("is_case").cast("double").alias("label"))
    )
    log_odds = (
        sum(col(name) * float(coef) for name, coef in zip(cols, lr_model.coefficients))
        + lr_model.intercept
    )
    return scaled.select(
        "person_id", "is_case", (1 / (1 + exp(-log_odds))).alias("score")
    )


def _feature_names(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name not in ("person_id", "is_case")]


def _with_distinct_count(
    members: DataFrame, events: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    counts = events.groupBy("person_id").agg(
        count_distinct(input_col).alias(output_col)
    )
    return members.join(counts, "person_id", "left").fillna(0, output_col)
