"""Read and write the CSV event extracts that are loaded into the raw table.

An extract is one entry in a landing folder: a CSV file, or a folder of CSV part files written by
Spark. Every file starts with a header.
"""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    isnull,
    left,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split_part,
    struct,
    when,
)

from clickmart.operators.joins import lookup_join
from clickmart.schemas import EVENT_COLUMNS, TEXT_LIMITS
from clickmart.sources.files import depth
from clickmart.sources.scratch import TempTables

LINES_PER_PART = 500_000

MAX_RECORD_LINES = sum(TEXT_LIMITS.values()) + 1
"""Maximum lines in a valid record. Lines in a longer quoted span are validated individually."""

_SPLIT_KEYS = ["file_name", "split"]


def _format_plain_decimal(amount: Column) -> Column:
    """Format a double without scientific notation, which the loader rejects."""
    text = amount.cast("string")
    decimal_text = amount.try_cast("decimal(38,20)").cast("string")
    return coalesce(when(text.contains("E"), decimal_text), text)


def write_extract(flat_events: DataFrame, landing: str, name: str) -> None:
    """Write flattened events as the extract `name`, overwriting any existing one."""
    formatted = flat_events.withColumn(
        "purchase_revenue", _format_plain_decimal(col("purchase_revenue"))
    )
    formatted.write.option("timeZone", "UTC").csv(
        f"{landing}/{name}",
        mode="overwrite",
        header=True,
        escape='"',
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def safe_extract_name(file_name: Column | str) -> Column:
    """Build a short, unique name for an archived file that is safe on any file system."""
    prefix = left(regexp_replace(file_name, "[^A-Za-z0-9.-]", "_"), lit(64))
    return concat_ws("-", prefix, md5(file_name))


def unpack_extracts(lines: DataFrame, landing: str) -> str:
    """Write archived (file_name, line_no, line_text) rows to `extract=<safe_extract_name>` folders.

    Each row is one record, even if it contains line breaks or unbalanced quotes. Records therefore
    end with a random delimiter, which is returned for use as `line_end` when reading. Large
    extracts are written as multiple parts in parallel, with a header added to each later part.
    """
    line_end = f"\x1e{secrets.token_urlsafe(9)}\n"
    records = lines.select(
        safe_extract_name("file_name").alias("extract"),
        floor((col("line_no") - 1) / LINES_PER_PART).alias("part"),
        "line_no",
        "line_text",
    )
    parts = records.groupBy("extract", "part").agg(F.min("line_no").alias("first_line"))
    headers = parts.filter(col("first_line") != 1).select(
        "extract", "part", lit(",".join(EVENT_COLUMNS)).alias("line_text")
    )
    (
        records.unionByName(headers, allowMissingColumns=True)
        .repartition("extract", "part")
        .sortWithinPartitions("extract", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("extract", "part")
        .text(landing, lineSep=line_end)
    )
    return line_end


class LandedExtracts:
    """A snapshot of the lines under `landing`, so validation and loading see the same data.

    Large files are read in splits. If `line_end` is set, each line is a record. Otherwise, files
    follow RFC 4180: lines end with LF or CRLF, and quoted fields can span multiple lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        temp_tables: TempTables,
        line_end: str | None = None,
    ):
        path = regexp_replace("_metadata.file_path", r"^[^/]*(//[^/]*)?/", "")
        raw_lines = spark.read.text(
            landing, lineSep=line_end or "\n", recursiveFileLookup=True
        )
        quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
        self._spans_lines = line_end is None
        self._lines = temp_tables.store(
            raw_lines.select(
                split_part(path, lit("/"), lit(depth(spark, landing) + 1)).alias(
                    "extract"
                ),
                col("_metadata.file_path").alias("file_name"),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("row_id"),
                col("value").alias("line_text"),
                (quote_count % 2 if self._spans_lines else lit(0)).alias("toggles"),
            )
        )
        split_aggs = [F.min("row_id").alias("first_id"), count("*").alias("lines")]
        self._splits = temp_tables.store(
            self._lines.groupBy(_SPLIT_KEYS).agg(*split_aggs)
        )
        self._working = temp_tables

    def records(self) -> DataFrame:
        """Return all non-header records with their `extract`, `file_name` and `line_text`."""
        headers = self._splits.filter("split = 0").selectExpr("first_id AS row_id")
        lines = lookup_join(
            self._lines, headers, ["row_id"], "left_anti", selective=True
        )
        if not self._spans_lines:
            return lines.drop("toggles")
        split_stats = lines.groupBy("extract", *_SPLIT_KEYS).agg(
            F.sum("toggles").alias("own"), F.min("row_id").alias("first_id")
        )
        file_window = Window.partitionBy("file_name")
        prior_toggles = F.sum("own").over(file_window.orderBy("split")) - col("own")
        multiline_splits = split_stats.select(
            "extract",
            *_SPLIT_KEYS,
            F.min("first_id").over(file_window).alias("file_id"),
            when(F.sum("own").over(file_window) > 0, prior_toggles).alias("earlier"),
        )
        multiline_splits = self._working.store(multiline_splits.dropna())
        records = lines.drop("toggles")
        if not multiline_splits.isEmpty():
            num_partitions = (
                self._splits.agg(F.max(_read_partition_id("first_id"))).first()[0] + 1
            )
            lines_to_merge = lookup_join(
                lines, multiline_splits.drop("extract"), _SPLIT_KEYS
            )
            merged = self._working.store(
                _merge_multiline_records(lines_to_merge, num_partitions)
            )
            file_names = multiline_splits.select(
                "extract", "file_name", "file_id"
            ).distinct()
            merged = lookup_join(merged, file_names, ["file_id"]).drop("file_id")
            single_line = lookup_join(
                records, multiline_splits, _SPLIT_KEYS, "left_anti", selective=True
            )
            records = single_line.unionByName(merged)
        return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))

    def numbered(self, records: DataFrame) -> DataFrame:
        """Add the starting `line_no` to a subset of `records()` without sorting the records."""
        running_lines = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split")
        )
        offset = (running_lines - col("lines") - col("first_id") + 1).alias("shift")
        with_offsets = records.join(
            self._splits.select(*_SPLIT_KEYS, offset), _SPLIT_KEYS
        )
        other_cols = records.drop("extract", *_SPLIT_KEYS, "row_id").columns
        return with_offsets.selectExpr(
            "extract", "file_name", "row_id + shift AS line_no", *other_cols
        )


def _read_partition_id(row_id_col: str) -> Column:
    """Extract the input partition ID from the upper bits of a `monotonically_increasing_id`."""
    return shiftright(row_id_col, 33).cast("int")


def _merge_multiline_records(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Merge the lines of each quoted span, using the quote toggle count from `earlier` splits.

    Each task sorts only one input partition, regardless of file count or size. Files are identified
    by `file_id` because a path is longer than most lines.
    """
    required_cols = ("file_id", "split", "row_id", "line_text", "toggles", "earlier")
    lines = lines.select(*required_cols, _read_partition_id("row_id").alias("reader"))
    lines = lines.repartitionById(num_partitions, "reader")
    split_keys = ("file_id", "split", "reader")
    running_toggles = F.sum("toggles").over(
        Window.partitionBy(*split_keys).orderBy("row_id")
    )
    prior_toggles = col("earlier") + running_toggles - col("toggles")
    is_quoted = (prior_toggles % 2 == 1) | (col("toggles") == 1)
    with_spans = lines.withColumn(
        "stretch", when(is_quoted, shiftright(prior_toggles, 1))
    )
    within_limit = (
        count("*").over(Window.partitionBy(*split_keys, "stretch")) <= MAX_RECORD_LINES
    )
    with_spans = with_spans.withColumn("stretch", when(within_limit, col("stretch")))
    single_line_id = when(isnull("stretch"), col("row_id"))
    parts = sort_array(collect_list(struct("split", "row_id", "line_text"))).alias(
        "parts"
    )
    records = with_spans.groupBy("file_id", "stretch", single_line_id).agg(parts)
    return records.selectExpr(
        "file_id",
        "parts[0].split AS split",
        "parts[0].row_id AS row_id",
        r"array_join(parts.line_text, '\n') AS line_text",
    )
