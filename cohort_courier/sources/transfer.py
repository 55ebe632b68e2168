"""Copy, merge and checksum files of any size, one byte range per task.

Part files are merged without going through a single node. On a mounted file system each task writes
its range at its own offset; other file systems use their native concat.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor

from cohort_courier.errors import DeliveryError
from cohort_courier.functions.crc32c import advance, crc32c
from cohort_courier.functions.text import literal
from cohort_courier.session import map_batches, get_shuffle_partitions
from cohort_courier.sources.delimited import HEADER_PART_FILE
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.workspace import scratch_folder

RANGE_BYTES = 64 << 20
COPIED_PART_PATTERN = re.compile(r"part-\d{9}\.csv")

_BLOCK_BYTES = 1 << 20


class Checksum(NamedTuple):
    """A file's size and, if requested, its CRC-32C as eight hex digits."""

    byte_count: int
    crc32c: str | None


class _TransferSpec(NamedTuple):
    """A source file or folder and its target: one file written `at_offsets`, separate part files, or None to scan."""

    source: str
    target: str | None = None
    at_offsets: bool = True


class _ByteRange(NamedTuple):
    """A byte range of one part file, and its position in the merged file."""

    route: int
    piece: str
    piece_no: int
    start: int
    length: int
    position: int
    bytes_after: int


class FileStats(NamedTuple):
    """A file's checksum and its number of lines starting with a quote (counted only when a CRC is computed)."""

    checksum: Checksum
    quoted_lines: int


def scan_files(spark: SparkSession, paths: Iterable[str]) -> dict[str, FileStats]:
    """Compute stats for each file in one pass. A folder of part files is treated as one merged file."""
    storage, paths = Storage(spark), list(paths)
    return dict(
        zip(
            paths,
            _transfer(
                spark,
                [_TransferSpec(storage.qualified(path)) for path in paths],
                with_crc=True,
            ),
        )
    )


def copy_files(
    spark: SparkSession,
    targets: Mapping[str, str],
    single_files: bool,
    with_crc: bool = False,
) -> dict[str, Checksum]:
    """Copy each file or folder of part files to its target in one job, and return each source's checksum."""
    storage, routes = Storage(spark), []
    with ExitStack() as stack:
        for source, target in targets.items():
            is_file, target = storage.is_file(source), storage.qualified(target)
            at_offsets = (single_files or is_file) and storage.is_mounted(target)
            if at_offsets:
                target = stack.enter_context(_mounted_temp_file(storage, target))
            elif single_files and not is_file:
                target = stack.enter_context(_concatenate_on_exit(storage, target))
            routes.append(_TransferSpec(storage.qualified(source), target, at_offsets))
        return {
            source: stats.checksum
            for source, stats in zip(targets, _transfer(spark, routes, with_crc))
        }


def copied_name(piece_no: int) -> str:
    """Return a copied part file's name. Parts are numbered sequentially after the header, so reruns overwrite them."""
    return f"part-{piece_no:09d}.csv"


def count_part_files(spark: SparkSession, path: str) -> int:
    """Return the number of files that a copy of this file or folder contains."""
    return _list_part_files(spark, [path]).count()


@contextmanager
def single_file(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path for part files, then merge them into the file `target` and delete them on exit.

    Not all network shares handle writes from multiple hosts safely, so a file merged on one is checksummed first.
    """
    storage = Storage(spark)
    if storage.is_mounted(target):
        with scratch_folder(spark) as scratch:
            yield f"{scratch}/pieces"
            with _mounted_temp_file(storage, storage.qualified(target)) as temp_path:
                (source_stats,) = _transfer(
                    spark,
                    [_TransferSpec(storage.qualified(f"{scratch}/pieces"), temp_path)],
                    with_crc=True,
                )
                (merged_stats,) = _transfer(
                    spark,
                    [_TransferSpec(temp_path)],
                    with_crc=True,
                    ranges=_file_ranges(spark, temp_path),
                )
                if merged_stats.checksum != source_stats.checksum:
                    raise DeliveryError(
                        f"the file joined for {target} differs from its pieces"
                    )
    else:
        with _concatenate_on_exit(storage, target) as staging_path:
            yield staging_path


@contextmanager
def _mounted_temp_file(storage: Storage, target: str) -> Iterator[str]:
    # Use a fixed name so that a retry overwrites the temp file left by an interrupted attempt.
    folder, _, name = target.rpartition("/")
    temp_path = f"{folder}/.{name}.draft"
    storage.write_text(temp_path, "")
    yield temp_path
    storage.put_in_place(temp_path, target)


@contextmanager
def _concatenate_on_exit(storage: Storage, target: str) -> Iterator[str]:
    if not storage.can_concatenate(target):
        raise DeliveryError(
            f"the file system of {target} cannot join files; deliver pieces or use a mounted folder"
        )
    with storage.scratch_folder(target.rpartition("/")[0]) as scratch:
        yield f"{scratch}/pieces"
        storage.put_in_place(storage.concatenate(f"{scratch}/pieces"), target)


def _transfer(
    spark: SparkSession,
    routes: list[_TransferSpec],
    with_crc: bool,
    ranges: DataFrame | None = None,
) -> list[FileStats]:
    """Transfer all byte ranges, and aggregate their sizes, partial CRCs and line counts per transfer spec."""
    storage = Storage(spark)
    ranges = _split_into_byte_ranges(spark, routes) if ranges is None else ranges
    num_partitions = (
        sum(storage.summary(route.source).byte_count for route in routes) // RANGE_BYTES
        + 1
    )
    transfer_fn = partial(_transfer_ranges, routes, with_crc)
    stats_df = map_batches(
        ranges.repartition(num_partitions),
        transfer_fn,
        "route int, length long, crc long, lines long",
    )
    totals = [(0, 0, 0)] * len(routes)
    for route_index, *sums in (
        stats_df.groupBy("route")
        .agg(F.sum("length"), bit_xor("crc"), F.sum("lines"))
        .collect()
    ):
        totals[route_index] = sums
    return [
        FileStats(Checksum(size, f"{crc:08x}" if with_crc else None), line_count)
        for size, crc, line_count in totals
    ]


def _list_part_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .filter("length > 0")
    )


def _split_into_byte_ranges(
    spark: SparkSession, routes: list[_TransferSpec]
) -> DataFrame:
    """Split each source's part files, in name order, into _ByteRange rows. Only file names and sizes are read."""
    when_clauses = " ".join(
        f"WHEN startswith(concat(path, '/'), {literal(route.source + '/')}) "
        f"THEN struct({route_index} AS route, {f'{RANGE_BYTES}L' if route.at_offsets else 'length'} AS step)"
        for route_index, route in enumerate(routes)
    )
    part_files_df = (
        _list_part_files(spark, [route.source for route in routes])
        .selectExpr(
            "path AS piece", "length AS size", f"inline(array(CASE {when_clauses} END))"
        )
        .coalesce(get_shuffle_partitions(spark))
    )
    offsets_df = part_files_df.selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY route ORDER BY piece) - size AS bytes_before",
        "sum(size) OVER (PARTITION BY route) AS total",
        "row_number() OVER (PARTITION BY route ORDER BY piece) - 1 AS piece_no",
    )
    return offsets_df.selectExpr(
        "*", "explode(sequence(0L, size - 1, step)) AS start"
    ).selectExpr(
        "route",
        "piece",
        "piece_no",
        "start",
        "least(step, size - start) AS length",
        "bytes_before + start AS position",
        "total - bytes_before - least(start + step, size) AS bytes_after",
    )


def _file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Return the _ByteRange rows for one file, even if it is hidden from Spark's file listing."""
    size = Storage(spark).summary(path).byte_count
    return spark.range(0, size, RANGE_BYTES, 1).selectExpr(
        "0 AS route",
        f"{literal(path)} AS piece",
        "0 AS piece_no",
        "id AS start",
        f"least({RANGE_BYTES}, {size} - id) AS length",
        "id AS position",
        f"greatest({size} - id - {RANGE_BYTES}, 0) AS bytes_after",
    )


def _transfer_ranges(
    routes: list[_TransferSpec], with_crc: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        range_stats = [
            _move(_ByteRange(**row), routes[row["route"]], with_crc)
            for row in batch.to_pylist()
        ]
        columns = pa.array(
            range_stats, pa.struct({"crc": pa.int64(), "lines": pa.int64()})
        ).flatten()
        yield pa.record_batch(
            [batch["route"], batch["length"], *columns],
            ["route", "length", "crc", "lines"],
        )


def _move(part: _ByteRange, route: _TransferSpec, with_crc: bool) -> tuple[int, int]:
    """Stream one byte range to its sink, and return its partial CRC and quoted line count. Retries are idempotent."""
    crc = line_count = 0
    fs, path = _resolve_file_system(part.piece)
    with fs.open_input_file(path) as source_file, _open_sink(part, route) as write:
        previous_byte = source_file.read_at(1, part.start - 1) if part.start else b"\n"
        source_file.seek(part.start)
        for remaining in range(part.length, 0, -_BLOCK_BYTES):
            read_size = min(remaining, _BLOCK_BYTES)
            block = source_file.read(read_size)
            if len(block) < read_size:
                raise EOFError(f"{part.piece} has shrunk since it was listed")
            write(block)
            if with_crc:
                crc = advance(crc, read_size) ^ crc32c(block)
                line_count += (previous_byte + block).count(b'\n"')
                previous_byte = block[-1:]
    return advance(crc, part.bytes_after), line_count


@contextmanager
def _open_sink(
    part: _ByteRange, route: _TransferSpec
) -> Iterator[Callable[[bytes], object]]:
    if route.target is None:
        yield lambda block: None
    elif route.at_offsets:
        with open(_resolve_file_system(route.target)[1], "r+b") as stream:
            stream.seek(part.position)
            yield stream.write
    else:
        name = part.piece.removeprefix(route.source)
        name = (
            name
            if name in ("", f"/{HEADER_PART_FILE}")
            else f"/{copied_name(part.piece_no)}"
        )
        fs, path = _resolve_file_system(route.target + name)
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(path, compression=None) as stream:
            yield stream.write


def _resolve_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
