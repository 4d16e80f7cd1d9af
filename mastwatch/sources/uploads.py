"""Parsing of alarm CSV uploads with varying layouts, resolving columns from each file's own header.

Spark's CSV reader applies one column order to all files, so uploads are read as lines and split
with built-in functions. The table and folder sources both produce *records*: ``file_id``, ``modified_at``,
the ``position`` in the file (0 is the header), the raw ``line``, and the ``layout``, which holds
the index of each alarm column in that file.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Container, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from mastwatch.functions import text
from mastwatch.functions.times import MINUTE
from mastwatch.model import ALARM_FIELDS
from mastwatch.operators.aggregates import Aggregate
from mastwatch.operators.ordered import split_into_ordered_blocks, cumulative_frame
from mastwatch.session import materialize
from mastwatch.sources import files
from mastwatch.sources.feeds import file_stream

log = logging.getLogger(__name__)

LANDING_ORDER = ("modified_at", "file_id")

Materializer = Callable[[DataFrame], DataFrame]

_PADDING = " \t"
# Matches a line with no quotes, no tabs and no spaces around its cells.
_SIMPLE_LINE_PATTERN = r'\A[^" \t]++(?:(?<!,) (?!,)[^" \t]++)*+\z'
# Matches a cell and its trailing comma. A quoted cell ends at a quote before a comma, preferring an unescaped quote.
_CELL_PATTERN = r'[ \t]*+("(?:[^"]++|""|"(?![ \t]*+,))*+"|"(?s:.*?)"|[^,]*+)[ \t]*+,'


def _clean_cell(cell: Column) -> Column:
    """Trim a cell's padding and unquote it if it is quoted."""
    trimmed = btrim(cell, lit(_PADDING))
    unquoted = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.like('"%"'), unquoted).otherwise(trimmed)


@cache
def _cells_of(line: str) -> Column:
    """Split a line into cleaned cells. Most lines have no quotes or padding and only need a plain split."""
    regex_cells = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN)), _clean_cell
    )
    return when(col(line).rlike(_SIMPLE_LINE_PATTERN), split(line, ",")).otherwise(
        regex_cells
    )


def _has_text(line: Column) -> Column:
    return line.rlike(r"[^ \t\r]|\r(?s:.)")


@cache
def _header_positions() -> Column:
    """Return the 1-based index of each alarm column's first occurrence in ``header``, or 0 if it is missing."""
    names = lit([field.csv for field in ALARM_FIELDS])
    return transform(
        names, lambda name: array_position(_cells_of("header"), name).cast("int")
    )


def _strip_carriage_return(line: str) -> Column:
    return expr(
        rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def extract_table_records(uploads_df: DataFrame) -> DataFrame:
    """Extract records from a table that stores each file's ``content`` in one row."""
    return (
        uploads_df.select(
            "file_id",
            "modified_at",
            F.filter(split("content", "\n"), _has_text).alias("lines"),
        )
        .withColumn("header", _strip_carriage_return("get(lines, 0)"))
        .withColumn("layout", _header_positions())
        .select(
            "file_id",
            "modified_at",
            "layout",
            posexplode_outer("lines").alias("position", "line"),
        )
        .filter("position > 0")
        .withColumn("line", _strip_carriage_return("line"))
    )


def _list_skipped_files(spark: SparkSession, folder: str) -> list[str]:
    skipped_paths, folder_glob = [], folder
    while files.has_glob_match(spark, f"{folder_glob}/*"):
        skipped_paths += files.glob_paths(spark, f"{folder_glob}/{{[_.]*,*._COPYING_}}")
        folder_glob += "/[!_.]*"
    return [path for path in skipped_paths if not path.endswith((".crc", "/_SUCCESS"))]


def report_skipped(
    spark: SparkSession, folder: str, known_paths: Container[str] = ()
) -> list[str]:
    """Log and return new paths under ``folder`` that Spark skips because they are named as hidden or in progress."""
    skipped_paths = [
        path for path in _list_skipped_files(spark, folder) if path not in known_paths
    ]
    if skipped_paths:
        log.warning(
            "Skipped for their names; rename them to have them loaded: %s",
            ", ".join(skipped_paths),
        )
    return skipped_paths


@contextmanager
def watching_skipped(
    spark: SparkSession, folder: str, every: timedelta = MINUTE
) -> Iterator[None]:
    """Poll for new skipped files while the context is open and report each once, as they never reach a micro-batch."""
    known_paths = set(_list_skipped_files(spark, folder))
    stop_event = threading.Event()

    def poll_skipped_files() -> None:
        while not stop_event.wait(every.total_seconds()):
            known_paths.update(report_skipped(spark, folder, known_paths))

    watcher = threading.Thread(target=poll_skipped_files, daemon=True)
    watcher.start()
    try:
        yield
    finally:
        stop_event.set()
        watcher.join()
    report_skipped(spark, folder, known_paths)


def read_folder_lines(
    spark: SparkSession, folder: str, as_stream: bool = False
) -> DataFrame:
    """Read the non-blank lines of the files in ``folder``. Only LF and CRLF are line terminators.

    Large files are split across tasks. ``file_id`` is a hash of the file path.
    """
    report_skipped(spark, folder)
    reader = file_stream(spark, bounded=True) if as_stream else spark.read
    return (
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
        .filter(_has_text(col("value")))
        .select(
            xxhash64("_metadata.file_path").alias("file_id"),
            col("_metadata.file_modification_time").alias("modified_at"),
            col("_metadata.file_block_start").alias("split_start"),
            _strip_carriage_return("value").alias("line"),
        )
    )


def with_line_positions(
    lines_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Add ``position`` and the header's ``layout`` to the output of ``read_folder_lines`` (or one micro-batch of it).

    The files are scanned once and persisted by ``materializer``. Offsets and headers are derived from each
    input split's line count and first line, which avoids sorting the lines or grouping them by file.
    """
    indexed_df = materializer(
        lines_df.withColumn("serial", monotonically_increasing_id())
    )
    split_keys = ["file_id", "split_start"]
    file_window = cumulative_frame(Window.partitionBy("file_id").orderBy("split_start"))
    splits_df = (
        indexed_df.groupBy(*split_keys)
        .agg(
            F.max("serial").alias("last"),
            count("*").alias("lines"),
            min_by("line", "serial").alias("opening"),
        )
        .withColumn("header", first("opening").over(file_window))
        .select(
            *split_keys,
            (F.sum("lines").over(file_window) - 1 - col("last")).alias("shift"),
            _header_positions().alias("layout"),
        )
    )
    joined_df = indexed_df.join(materializer(splits_df), split_keys)
    return joined_df.selectExpr(
        "file_id", "modified_at", "layout", "serial + shift AS position", "line"
    )


def extract_line_records(
    lines_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Extract records from the output of ``read_folder_lines``, dropping each file's header."""
    return with_line_positions(lines_df, materializer).filter("position > 0")


def assign_seq(
    lines_df: DataFrame,
    last_seq: int,
    materializer: Materializer,
    order_by: Sequence[str] = LANDING_ORDER,
) -> DataFrame:
    """Assign each line or record a ``seq`` greater than ``last_seq``, ordered by file (``order_by``) and then position.

    Only one row per file is sorted, to compute each file's starting sequence number.
    """
    file_sizes_df = materializer(
        lines_df.groupBy(*LANDING_ORDER).agg((F.max("position") + 1).alias("size"))
    )
    end_offsets_df = split_into_ordered_blocks(file_sizes_df, [], order_by).running(
        [Aggregate("end", "sum", "size")]
    )
    start_seqs_df = materializer(
        end_offsets_df.selectExpr("file_id", f"{last_seq + 1}L + end - size AS seq")
    )
    return lines_df.join(start_seqs_df, "file_id").withColumn(
        "seq", col("seq") + col("position")
    )


def extract_raw_cells(records_df: DataFrame) -> DataFrame:
    """Replace each record's line with the seven alarm columns as strings. Empty and missing cells become null."""
    passthrough_columns = [
        name for name in records_df.columns if name not in ("layout", "line")
    ]
    cell_exprs = (
        f"nullif(get(cells, layout[{i}] - 1), '') AS {field.column}"
        for i, field in enumerate(ALARM_FIELDS)
    )
    return records_df.withColumn("cells", _cells_of("line")).selectExpr(
        *passthrough_columns, *cell_exprs
    )


@cache
def _parsed_cells() -> dict[str, Column]:
    return {
        field.column: text.parse(col(field.column), field.type)
        for field in ALARM_FIELDS
    }


def cast_records(cells_df: DataFrame) -> DataFrame:
    """Cast the raw cells, keeping every record. Empty or invalid cells default to 0, false or a null timestamp."""
    parsed = _parsed_cells()
    return cells_df.withColumns(
        {
            f.column: text.coalesce_default(parsed[f.column], f.type)
            for f in ALARM_FIELDS
        }
    )


def find_defaulted_cells(cells_df: DataFrame) -> DataFrame:
    """Return the file, column name and raw ``text`` (null if empty) of each cell that is defaulted when cast."""
    parsed = _parsed_cells()
    cell_structs = (
        when(
            parsed[f.column].isNull(),
            struct(lit(f.csv).alias("column_name"), col(f.column).alias("text")),
        )
        for f in ALARM_FIELDS
    )
    exploded_df = cells_df.select(
        "file_id", explode(array(*cell_structs)).alias("cell")
    )
    return exploded_df.filter("cell IS NOT NULL").select("file_id", "cell.*")


def bad_cells(cells_df: DataFrame) -> DataFrame:
    """Return the non-empty cells that fail to parse."""
    return find_defaulted_cells(cells_df).filter("text IS NOT NULL")


def error_counts(records_df: DataFrame, defaulted_df: DataFrame) -> DataFrame:
    """Count empty and invalid cells from ``find_defaulted_cells`` per file and column, with the file's record count."""
    record_counts_df = records_df.groupBy("file_id").agg(count("*").alias("records"))
    errors_df = defaulted_df.groupBy("file_id", "column_name").agg(
        count_if(isnull("text")).alias("empty_cells"), count("text").alias("bad_cells")
    )
    return errors_df.join(record_counts_df, "file_id").select(
        "file_id", "column_name", "records", "empty_cells", "bad_cells"
    )
