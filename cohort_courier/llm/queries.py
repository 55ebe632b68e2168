"""Report queries that run each operator on its full table with production settings and return one row per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cohort_courier.llm.bpe import encode_and_decode, load_vocabulary
from cohort_courier.llm.chat import TURNS_PER_PART, ChatTemplate, format_conversations
from cohort_courier.llm.embedding_dedup import CosineSearch, cluster_embeddings
from cohort_courier.llm.language_id import identify_languages, train_language_models
from cohort_courier.llm.mixing import plan_mix, round_robin_weights
from cohort_courier.llm.quality_classifier import score_quality, train_quality_model
from cohort_courier.llm.quality_rules import apply_quality_rules
from cohort_courier.llm.simhash import simhash_groups
from cohort_courier.llm.suffix_dedup import cut_repeats, find_repeats
from cohort_courier.llm.token_counts import TokenCounter, count_tokens
from cohort_courier.llm.tokenizer_files import tokenizer_path
from cohort_courier.sources.workspace import unique_path

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_COSINE = 0.93
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
REPEAT_BYTES = 50
TOKEN_LIMIT = 1024
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality classifier trained with a 20% holdout."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _fold_id(5) == 0
    train_labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored_docs = score_quality(docs, train_quality_model(docs, train_labels))
    prediction = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's count of near neighbours with the same label, its cluster and whether to keep it."""
    return cluster_embeddings(
        read_table(spark, folder, "embeddings"), CosineSearch(MIN_COSINE)
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(spark, tokenizer_path(RANK_FILE, tokenizer_folder))
    return encode_and_decode(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest_strings(col("token_ids").cast("array<string>"), " ").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained with a 25% holdout.

    `rejected` marks texts that fit the predicted language too poorly for the prediction to be reliable.
    """
    docs = read_table(spark, folder, "documents")
    is_held_out = _fold_id(4) == 2
    return identify_languages(
        docs, train_language_models(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("probability").alias("score"),
        "cross_entropy",
        (col("language") != col("closest")).alias("rejected"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix with round-robin source weights."""
    plan = plan_mix(
        read_table(spark, folder, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
        max_copies=MAX_COPIES,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rule_results = apply_quality_rules(
        read_table(spark, folder, "documents"), report=metric_names
    )
    return rule_results.selectExpr(
        "doc_id",
        *metric_names,
        "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed",
        "kept",
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_folder: str | None = None,
    cache_folder: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts. Without a previous run's `cache_folder`, the cache starts empty."""
    counter = TokenCounter.from_file(
        spark, tokenizer_path(TOKENIZER_FILE, tokenizer_folder)
    )
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        counter,
        cache_folder or unique_path(spark, "cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many bytes of each document duplicate an earlier document, and a digest of the remaining text."""
    docs = read_table(spark, folder, "documents")
    return cut_repeats(docs, find_repeats(docs, REPEAT_BYTES)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def conversation_digests(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations, then parse the output and hash the turns and the text included in the loss.

    SHA-256 needs its whole input at once, so multi-part conversations are reassembled here. Single-part
    conversations skip that aggregation.
    """

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

    parts = _parse_formatted_parts(
        format_conversations(turns, template, turns_per_part), template
    )
    multi_part_conversations = (
        parts.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("part")))
    )
    conversations = (
        parts.filter("n_parts = 1")
        .select("conv_id", array("part").alias("parts"))
        .union(multi_part_conversations)
    )
    return conversations.select(
        "conv_id",
        array_sum(col("parts.n_turns")).alias("n_turns"),
        _digest_strings(col("parts.lines")).alias("turns_sha256"),
        array_sum(transform("parts.learned", length)).alias("loss_chars"),
        _digest_strings(col("parts.learned")).alias("loss_sha256"),
        array_sum(col("parts.chars")).alias("formatted_chars"),
    )


def _parse_formatted_parts(
    formatted_parts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Parse each formatted part into a `part` struct with its turns and the text selected by the loss mask."""
    turn_lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        F.filter("segments", lambda segment: segment["loss"])["text"], template.unescape
    )
    part_struct = struct(
        "part_no",
        size("turns").alias("n_turns"),
        length("formatted").alias("chars"),
        array_join(turn_lines, "").alias("lines"),
        array_join(loss_texts, "").alias("learned"),
    )
    parsed_parts = formatted_parts.withColumn("turns", template.parse(col("formatted")))
    return parsed_parts.select("conv_id", "n_parts", part_struct.alias("part"))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _digest_strings(strings: Column, separator: str = "") -> Column:
    return sha2(array_join(strings, separator), 256)
