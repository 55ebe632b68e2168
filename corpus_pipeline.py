"""Convert raw documents to token ids for training: filter, deduplicate documents and passages, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER [--work FOLDER]

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All but the last preserve their input columns. Every stage reads texts without truncation, passes
extra columns through regardless of their names or values, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cohort_courier.llm import queries
from cohort_courier.llm.bpe import encode_documents, load_vocabulary
from cohort_courier.llm.mixing import mix_documents, round_robin_weights
from cohort_courier.llm.quality_rules import drop_rejected
from cohort_courier.llm.simhash import drop_near_duplicates
from cohort_courier.llm.suffix_dedup import deduplicate_passages
from cohort_courier.llm.tokenizer_files import tokenizer_path
from cohort_courier.session import start_session
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.workspace import (
    intermediate_path,
    scratch_folder,
    store,
    temporary_tables,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_COMPLETION_MARKER = ".finished"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are not deduplicated."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of copies, repeated rows and near copies: the one with the smallest id.

    Null and empty texts are one group. A row without an id stays only if no row of its group has one.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, keeping all rows and updating `n_chars`.

    Null and empty texts, and rows with a null id, are unchanged. Duplicate rows count as one document and get the
    same edits.
    """
    deduped_df = deduplicate_passages(docs, queries.REPEAT_BYTES)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Upsampled copies keep their id.

    Null and empty texts have size zero but are sampled normally. Duplicate rows count separately; a hash breaks ties.
    """
    return mix_documents(
        docs, round_robin_weights(queries.SOURCE_WEIGHTS), max_copies=queries.MAX_COPIES
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with losslessly encoded `token_ids` and their count. Null and empty texts produce no tokens.

    Rows are encoded independently, including duplicates. Existing `token_ids` and `n_tokens` columns are overwritten.
    """
    encoded_df = encode_documents(
        docs, load_vocabulary(spark, tokenizer_path(queries.RANK_FILE)), verify=True
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each output as Parquet in the shared folder.

    Each intermediate output is deleted once the next is written, so at most two are stored at a time.
    """
    docs, (*upstream_stages, (last_name, last_stage)) = (
        queries.read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with ExitStack() as cleanup_stack:
        previous_scope = ExitStack()
        for name, stage in upstream_stages:
            current_scope = cleanup_stack.enter_context(ExitStack())
            docs = _write_stage(
                stage,
                docs,
                sf_dir,
                f"{current_scope.enter_context(scratch_folder(spark))}/{name}",
            )
            previous_scope.close()
            previous_scope = current_scope
        return _write_stage(
            last_stage, docs, sf_dir, intermediate_path(spark, last_name)
        )


def run_resumably(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Like `run`, but checkpoint every stage in `work_folder` and resume after the last completed stage.

    A stage is recomputed if its input or stored output has changed. Code and tokenizer changes are not detected, so
    use a new folder after changing either.
    """
    path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        path = _get_or_compute_stage(
            work_folder,
            f"{name}-{_fingerprint_table(spark, path)}",
            stage,
            spark.read.parquet(path),
            sf_dir,
        )
    return spark.read.parquet(path)


def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> DataFrame:
    with temporary_tables(docs.sparkSession):
        return store(stage(docs.sparkSession, docs, sf_dir), path)


def _get_or_compute_stage(
    folder: str, label: str, stage: Stage, docs: DataFrame, sf_dir: str
) -> str:
    """Return the output path for `label`, running the stage unless a stored output matches its marker's fingerprint."""
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession)
    for marker_name in storage.names(folder, f"{label}-*{_COMPLETION_MARKER}"):
        path = f"{folder}/{marker_name.removesuffix(_COMPLETION_MARKER)}"
        if storage.exists(path) and storage.read_text(
            path + _COMPLETION_MARKER
        ) == _fingerprint_table(spark, path):
            return path
    path = f"{folder}/{label}-{uuid.uuid4().hex}"
    _write_stage(stage, docs, sf_dir, path)
    storage.write_text(path + _COMPLETION_MARKER, _fingerprint_table(spark, path))
    return path


def _fingerprint_table(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of each file in a table, without opening the files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded mix")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args()
    spark = start_session("corpus-pipeline")
    with temporary_tables(spark):
        sf_dir, work_folder = args.tables, args.work
        encoded_df = (
            run_resumably(spark, sf_dir, work_folder)
            if work_folder
            else run(spark, sf_dir)
        )
        encoded_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
