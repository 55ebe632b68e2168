"""Parallel reads of delivered files whose fields may contain line breaks.

Spark's CSV reader processes a multiline file in a single task. That works for part files, which are bounded
in size, but not for an arbitrarily large single file, so those are split into records based on their quoting.
Record starts are detected by pattern, so a missing quote or a stray line only corrupts its own record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode_outer,
    expr,
    from_csv,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cohort_courier.errors import DeliveryError
from cohort_courier.sources.delimited import (
    BACKSLASH,
    DOUBLED,
    HEADER_PART_FILE,
    CORRUPT_RECORD_COLUMN,
    PART_FILE_GLOB,
    Dialect,
    csv_reader,
)
from cohort_courier.sources.storage import Storage

# Content of a quoted field, by dialect. Possessive quantifiers avoid stack overflows on long values.
_FIELD_PATTERNS = {BACKSLASH: r'(?:[^"\\]++|\\.)*+', DOUBLED: r'(?:[^"]++|"")*+'}


class DeliveredFile:
    """A delivered table, stored as a single file or a folder of part files."""

    def __init__(self, spark: SparkSession, path: str, dialect: Dialect) -> None:
        storage = Storage(spark)
        self._spark = spark
        self.path = path
        self.dialect = dialect
        self._whole = storage.is_file(path)
        self._selection = (
            {}
            if self._whole
            else {"pathGlobFilter": PART_FILE_GLOB, "recursiveFileLookup": "true"}
        )
        header_path = path if self._whole else f"{path}/{HEADER_PART_FILE}"
        if not storage.exists(header_path):
            raise DeliveryError(f"{path} is missing or unfinished")
        self.header = storage.first_line(header_path)

    @property
    def columns(self) -> list[str]:
        return self.dialect.fields(self.header + "\n")[0]

    def check_header(self, columns: list[str]) -> None:
        if self.columns != columns:
            raise DeliveryError(
                f"{self.path} does not begin with the header of {', '.join(columns)}"
            )

    def rows(
        self, schema: StructType, keep_malformed: bool = False, by_shape: bool = False
    ) -> DataFrame:
        """Return typed rows. Malformed records fail the job, or go to CORRUPT_RECORD_COLUMN with `keep_malformed`.

        Part files use Spark's faster CSV reader, where a missing quote can also corrupt the next record.
        Set `by_shape` to detect their record boundaries by pattern, as is done for single files.
        """
        self.check_header(schema.names)
        if self._whole or by_shape:
            return (
                self.records()
                .select(self.parse(schema, keep_malformed).alias("row"))
                .select("row.*")
            )
        schema, options = _configure_parse_mode(schema, keep_malformed)
        return (
            csv_reader(self._spark, schema, self.dialect)
            .options(**self._selection, **options)
            .load(self.path)
        )

    def text_rows(self) -> DataFrame:
        """Return the records as string columns named after the file's header."""
        return self.rows(
            StructType([StructField(name, StringType()) for name in self.columns])
        )

    def records(self) -> DataFrame:
        """Return the raw text of each data record, without its line terminator, in the `record` column."""
        reader = self._spark.read.options(**self._selection)
        if self.dialect == BACKSLASH:
            records_df = _reassemble_backslash_records(
                reader.text(self.path, lineSep='\n"')
            )
        else:
            records_df = _reassemble_doubled_quote_records(
                reader.text(self.path, lineSep="\n")
            )
        is_header = col("opens_file") & (col("record") == self.header)
        return (records_df.filter(~is_header) if self._whole else records_df).select(
            "record"
        )

    def record_marks(self) -> DataFrame:
        """Return one zero-column row per record for counting, using the cheapest read path."""
        needs_parser = self.dialect != BACKSLASH and not self._whole
        return (self.text_rows() if needs_parser else self.records()).select()

    def records_with_ids(self, id_column: str) -> DataFrame:
        """Return each raw record with the numeric id from its first field; the other fields are not parsed."""
        first_field = """substr(substring_index(record, '"', 2), 2)"""
        return self.records().selectExpr(
            f"try_cast({first_field} AS bigint) AS {id_column}", "record"
        )

    def parse(self, schema: StructType, keep_malformed: bool) -> Column:
        """Parse the `record` column into a struct of typed fields.

        Spark's parser could misparse a malformed record or expose its content in an error. Such records are
        replaced with an unambiguously malformed placeholder that holds only the record's id, if it is readable.
        """
        row_id = regexp_extract("record", r'\A"?(-?\d+)"?(?:\||\z)', 1)
        placeholder = concat(lit('"'), row_id, lit('"' + '|""' * len(schema)))
        record = when(self.has_fields(len(schema)), col("record")).otherwise(
            placeholder
        )
        schema, options = _configure_parse_mode(schema, keep_malformed)
        return from_csv(
            record, schema.toNullable().toDDL(), self.dialect.options | options
        )

    def has_fields(self, count: int) -> Column:
        """Check whether the `record` column consists of exactly `count` quoted fields."""
        field_pattern = f'"{_FIELD_PATTERNS[self.dialect]}"'
        return col("record").rlike(
            rf"(?s)\A{field_pattern}(?:\|{field_pattern}){{{count - 1}}}+\z"
        )


def _configure_parse_mode(
    schema: StructType, keep_malformed: bool
) -> tuple[StructType, dict[str, str]]:
    if not keep_malformed:
        return schema, {"mode": "FAILFAST"}
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    return (
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]),
        options,
    )


def _reassemble_backslash_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records from text that was split on every line feed followed by a quote.

    With trimmed values and backslash-escaped quotes, a line feed is next to an unescaped quote only between records.
    The split strips the opening quote from all but a file's first record, and the last keeps its line terminator.
    A line with no opening quote stays attached to the previous record and is split off here.
    """
    # Of the fragments that start with a quote, only these can be records whose first field is empty.
    is_ambiguous = r"""value RLIKE r'\A"(?:[|\n]|\z)'"""
    has_even_quotes = (
        r"""octet_length(regexp_replace(value, r'(?s)\\.?|[^"\\]+', '')) % 2 = 0"""
    )
    restored_df = fragments_df.selectExpr(
        f"""startswith(value, '"') AND (NOT {is_ambiguous} OR {has_even_quotes}) AS opens_file""",
        "IF(endswith(value, chr(10)), left(value, length(value) - 1), value) AS body",
    ).selectExpr("""IF(opens_file, body, concat('"', body)) AS text""", "opens_file")
    record_pattern = r'(?s)(?=.)((?:[^"\\]++|\\.?|"(?!\n))*+"?)\n?'
    parts = when(
        col("text").contains('"\n'), regexp_extract_all("text", lit(record_pattern), 1)
    )
    exploded_df = restored_df.withColumn("part", explode_outer(parts))
    return exploded_df.select(coalesce("part", "text").alias("record"), "opens_file")


def _reassemble_doubled_quote_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records in the doubled-quote dialect, where a line can be ambiguous without its context.

    Each file block is processed by its own task. The parser state carried over from earlier blocks comes from a
    summary with one row per block. Lines are then grouped by record.
    """
    classified_df = _classify_lines(lines_df)
    block_window = Window.partitionBy("file", "block").orderBy("position")
    flagged_df = _with_record_starts(
        classified_df.join(_get_block_entry_states(classified_df), ["file", "block"]),
        block_window,
    )

    later_starts = count_if("starts").over(
        Window.partitionBy("file", "block")
    ) - count_if("starts").over(block_window)
    started_in_block = F.max("starts").over(block_window)
    numbered_df = flagged_df.withColumns(
        {
            "opens_file": (col("block") == 0) & (row_number().over(block_window) == 1),
            "stands_alone": col("starts")
            & lead("starts", default=False).over(block_window),
            # Number records backwards from the block's end, so one that spans into later blocks is always 0.
            "home_block": when(started_in_block, col("block")).otherwise(
                col("last_block_with_start")
            ),
            "record_no": when(started_in_block, later_starts).otherwise(0),
        }
    )
    sorted_lines = array_sort(collect_list(struct("block", "position", "value")))
    merged_df = (
        numbered_df.filter("NOT stands_alone")
        .groupBy("file", "home_block", "record_no")
        .agg(
            array_join(sorted_lines["value"], "\n").alias("record"),
            F.max("opens_file").alias("opens_file"),
        )
    )
    single_line_df = numbered_df.filter("stands_alone").select(
        col("value").alias("record"), "opens_file"
    )
    return single_line_df.unionByName(merged_df.select(single_line_df.columns))


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    """Classify each line by its effect on the parser state, i.e. whether a quoted field is open.

    Most lines are valid only as a record's first line or only as a continuation, or are malformed. These determine
    the state (`settles`), and `bit` is 1 if they leave a field open. Any other line toggles the state if `bit` is 1.
    """
    field_pattern = _FIELD_PATTERNS[DOUBLED]
    line = col("value")
    tail_pattern = rf'{field_pattern}(?:"\|"{field_pattern})*+"?\z'
    line_stats_df = lines_df.select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        (octet_length(line) - octet_length(replace(line, lit('"')))).alias("quotes"),
        line.rlike(rf'\A"{tail_pattern}').alias("can_open"),
        line.rlike(rf"\A{tail_pattern}").alias("can_continue"),
    )
    return line_stats_df.selectExpr(
        "* EXCEPT (quotes, can_open, can_continue)",
        "can_open AND NOT can_continue AS must_open",
        "quotes > 0 AND NOT (can_open AND can_continue) AS settles",
        """CASE WHEN can_open OR quotes = 0 THEN quotes % 2
                WHEN can_continue THEN 1 - quotes % 2
                ELSE int(NOT endswith(value, '"')) END AS bit""",
    )


def _get_block_entry_states(classified_df: DataFrame) -> DataFrame:
    """Return whether each block starts inside a field (`open_at_entry`), and the block where that record began."""
    assumed_open_df = classified_df.drop("value").withColumn("open_at_entry", lit(1))
    line_states_df = _with_record_starts(
        assumed_open_df, Window.partitionBy("file", "block").orderBy("position")
    )
    open_at_exit = max_by(expr("IF(settles, bit, (is_open + bit) % 2)"), "position")
    # Reduce each block to one state transition, so it can be treated like a single line.
    blocks_df = line_states_df.groupBy("file", "block").agg(
        F.max("settles").alias("settles"),
        when(F.max("settles"), open_at_exit).otherwise(1 - open_at_exit).alias("bit"),
        F.max("starts").alias("starts_anyway"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    block_states_df = _with_is_open(
        blocks_df.withColumn("open_at_entry", lit(0)), file_window
    )
    last_start_block = F.max(
        expr("IF(is_open = 0 OR starts_anyway, block, NULL)")
    ).over(_before(file_window))
    entry_states_df = block_states_df.withColumn(
        "last_block_with_start", last_start_block
    )
    return entry_states_df.selectExpr(
        "file", "block", "is_open AS open_at_entry", "last_block_with_start"
    )


def _with_record_starts(lines_df: DataFrame, window: WindowSpec) -> DataFrame:
    return _with_is_open(lines_df, window).withColumn(
        "starts", expr("is_open = 0 OR must_open")
    )


def _with_is_open(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether a field is open before each row, using the parity of `bit` from the last `settles` row onward."""
    cumulative_df = transitions_df.withColumn(
        "bits_before", coalesce(F.sum("bit").over(_before(window)), lit(0))
    )
    bits_at_reset = F.max(when(col("settles"), col("bits_before"))).over(
        _before(window)
    )
    return cumulative_df.withColumn(
        "is_open", (col("bits_before") + coalesce(bits_at_reset, "open_at_entry")) % 2
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
