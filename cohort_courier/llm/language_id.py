"""Language identification by selecting the character model with the lowest per-character cross-entropy.

Confidence is calibrated on held-out data. A second set of models is trained with one in ten documents held out. The
held-out cross-entropies determine each language's rejection threshold (`ceilings`) and the inverse softmax
temperature (`sharpness`) that converts the differences between languages into probabilities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    pmod,
    stddev,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cohort_courier.llm.kernels import map_texts, sanitised_text
from cohort_courier.llm.kneser_ney import (
    UNIFORM_BITS,
    HashArrays,
    count_ngrams,
    compute_smoothed_terms,
)
from cohort_courier.llm.selection import row_key
from cohort_courier.operators.lookup import Lookup
from cohort_courier.sources.workspace import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
TERMS_PER_PASS = 4_000_000

_FOLDS = 10
_INVERSE_TEMPERATURES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
_MIN_CALIBRATION_SAMPLES = 5
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModels:
    """Per-language model `terms` and calibration parameters. Model ids are indices into `languages`."""

    languages: tuple[str, ...]
    order: int
    terms: DataFrame
    ceilings: tuple[float, ...]
    sharpness: float = 8.0


def train_language_models(
    docs: DataFrame, order: int = 4, false_rejection_rate: float = 0.01
) -> LanguageModels:
    """Train character n-gram models of the given `order` on all texts with a non-null `lang`.

    Thresholds are set to reject about `false_rejection_rate` of a language's own texts. A language with too few
    documents to calibrate has no threshold. Duplicate rows each count, and identical texts always fall on the same
    side of the train/holdout split. If no document is labelled, no language is learned.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    labelled_df = docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    languages = tuple(
        sorted(
            row.lang
            for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    language_no = array_position(_array_literal(languages, "string"), col("lang")) - 1
    is_holdout = pmod(xxhash64("text"), lit(_FOLDS)) == 0
    labelled_df = labelled_df.select(
        "text",
        language_no.cast("int").alias("language_no"),
        is_holdout.alias("set_aside"),
    )

    # Count n-grams for both sets of models in one pass. Calibration model ids are offset to follow the final ones.
    offset = len(languages)
    folds_df = labelled_df.withColumn(
        "model", expr(f"language_no + IF(set_aside, 0, {offset})")
    )
    counts_df = materialise(count_ngrams(folds_df, order), "counts")
    totals_df = counts_df.groupBy(
        expr(f"model % {max(offset, 1)} AS model"), "gram"
    ).agg(F.sum("n").alias("n"))
    terms_df = materialise(
        compute_smoothed_terms(
            totals_df.union(counts_df.filter(f"model >= {offset}")), order
        ),
        "terms",
    )

    final_models = LanguageModels(
        languages, order, terms_df.filter(f"model < {offset}"), (math.inf,) * offset
    )
    calibration_models = replace(
        final_models,
        terms=terms_df.filter(f"model >= {offset}").withColumn(
            "model", col("model") - offset
        ),
    )
    holdout_df = compute_cross_entropies(
        labelled_df.filter("set_aside").selectExpr("language_no AS doc_id", "text"),
        calibration_models,
    )
    return _calibrate(
        final_models,
        holdout_df.selectExpr("doc_id AS language_no", "entropies"),
        false_rejection_rate,
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, terms_per_pass: int = TERMS_PER_PASS
) -> DataFrame:
    """Return each row's `doc_id`, `closest` language, its `cross_entropy` in bits and `probability`, and `language`.

    `language` equals `closest`, or UNDETERMINED if the cross-entropy exceeds that language's rejection threshold. Ties
    go to the first language in code point order. If the text is null or has no letters, or no language was learned,
    both columns are UNDETERMINED and the probability is 0.

    Predictions depend only on the text, which is never truncated. Duplicate rows and rows with a null id each get a
    result. Other columns are ignored, and empty input gives an empty result.
    """
    min_entropy = array_min("entropies")
    best_index = array_position("entropies", min_entropy).cast("int") - 1
    closest = get(_array_literal(models.languages, "string"), best_index)
    is_accepted = min_entropy <= get(
        _array_literal(models.ceilings, "double"), best_index
    )
    return compute_cross_entropies(docs, models, terms_per_pass).select(
        "doc_id",
        coalesce(closest, lit(UNDETERMINED)).alias("closest"),
        min_entropy.alias("cross_entropy"),
        coalesce(_softmax_probability(min_entropy, models.sharpness), lit(0.0)).alias(
            "probability"
        ),
        when(is_accepted, closest).otherwise(UNDETERMINED).alias("language"),
    )


def compute_cross_entropies(
    docs: DataFrame, models: LanguageModels, terms_per_pass: int = TERMS_PER_PASS
) -> DataFrame:
    """Return each row's `doc_id` and `entropies`: bits per character in each language, or null if it has no letters.

    Each task receives at most about `terms_per_pass` terms of 12 bytes each. Larger models are applied in several
    passes over the texts and the partial scores are summed, so no term is pruned.
    """
    num_passes = max(1, math.ceil(models.terms.count() / terms_per_pass))

    def score_pass(pass_no: int) -> Column:
        terms = models.terms.filter(
            pmod(xxhash64("model", "key"), lit(num_passes)) == pass_no
        ).toArrow()
        scorer = HashArrays(terms, range(len(models.languages)), models.order)
        return map_texts(
            scorer, "characters long, bits array<double>", _SLICE_BYTES
        ).alias("sums")

    scored_df = docs.select(
        "doc_id",
        row_key("text"),
        sanitised_text().rlike(r"\p{L}").alias("has_letter"),
        score_pass(0),
    )
    scored_df = scored_df.select("doc_id", "row_key", "has_letter", "sums.*")
    for pass_no in range(1, num_passes):
        partial_df = docs.select(
            row_key("text"), score_pass(pass_no)["bits"].alias("more")
        ).dropDuplicates(["row_key"])
        joined_df = Lookup.stored(partial_df, "row_key").attach(
            materialise(scored_df, "sums")
        )
        scored_df = joined_df.withColumn(
            "bits", zip_with("bits", "more", lambda x, y: x + y)
        ).drop("more")
    entropies = transform(
        "bits", lambda bits: UNIFORM_BITS - bits / greatest("characters", lit(1))
    )
    return scored_df.select(
        "doc_id", when(col("has_letter"), entropies).alias("entropies")
    )


def _calibrate(
    models: LanguageModels, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    holdout_df = (
        materialise(holdout_df, "calibration")
        .dropna()
        .withColumn("own", get("entropies", "language_no"))
    )
    # In a small sample even the maximum underestimates the threshold, so use at least mean + 3 standard deviations.
    threshold = greatest(
        percentile_approx("own", 1 - false_rejection_rate),
        avg("own") + 3 * stddev("own"),
    )
    losses = [
        F.sum(-log(_softmax_probability(col("own"), beta) + 1e-9))
        for beta in _INVERSE_TEMPERATURES
    ]
    summary_df = holdout_df.groupBy("language_no").agg(
        count("*").alias("texts"),
        threshold.alias("ceiling"),
        array(*losses).alias("losses"),
    )
    language_stats = summary_df.filter(
        col("texts") >= _MIN_CALIBRATION_SAMPLES
    ).collect()
    if not language_stats:
        return models
    thresholds = {row.language_no: row.ceiling for row in language_stats}
    # Ties go to the lowest inverse temperature, which gives the most conservative probabilities.
    total_losses = [
        round(sum(losses), 3) for losses in zip(*(row.losses for row in language_stats))
    ]
    return replace(
        models,
        ceilings=tuple(
            thresholds.get(language_no, math.inf)
            for language_no in range(len(models.languages))
        ),
        sharpness=min(zip(total_losses, _INVERSE_TEMPERATURES))[1],
    )


def _softmax_probability(entropy: Column, inverse_temperature: float) -> Column:
    """Return the softmax probability of the language with this cross-entropy, normalised over all `entropies`."""
    denominator = aggregate(
        "entropies",
        lit(0.0),
        lambda acc, x: acc + exp(inverse_temperature * (entropy - x)),
    )
    return try_divide(lit(1.0), denominator)


def _array_literal(values: tuple, element_type: str) -> Column:
    return array(*map(lit, values)).cast(f"array<{element_type}>")
