"""Parse folders of CSV exports with header rows into typed readings and rejected lines."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadswing.functions import csv_fields
from loadswing.functions.values import finite_or_null
from loadswing.operators.joins import lookup
from loadswing.settings import Series
from loadswing.sources.files import materialize

# Break timestamp ties by file, then by line number.
EXPORTED_READINGS = Series(tiebreakers=("file_id", "file_name", "line_no"))

# A file up to this size is read by one task. Larger files are split, which takes an extra pass.
WHOLE_FILE_BYTES = 16 * 2**20

# Schema of a parsed line, which holds either a reading or a rejection reason and the raw text.
LINE_SCHEMA = (
    "local_time timestamp_ntz, unit string, run_number bigint, mwsel double, "
    "extras map<string, string>, reason string, raw_line string"
)
_READING_COLUMNS = (*csv_fields.HEADER_NAMES.values(), "extras")
_REJECT_COLUMNS = ("reason", "raw_line")
# Spark reports local file URIs both with and without an empty authority (file:/// and file:/).
_EMPTY_AUTHORITY = ":///"


def read_exports(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse every non-empty line after the header of each file.

    Lines are identified by `file_name` and `line_no`. A file named `<number>.csv` also gets that
    number as its `file_id`. Split the result with `get_accepted_readings` and `get_rejected_lines`.
    """
    return parse_lines(
        read_numbered_lines(spark, path, whole_file_bytes).drop("file_path")
    )


def read_numbered_lines(
    spark: SparkSession, path: str | list[str], whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read each `raw_line` with its `file_path` and `line_no`, as input for `parse_lines`."""
    file_name = _decode_file_name("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    file_id = F.regexp_extract(file_name, r"\A(-?\d+)\.csv\z", 1).try_cast("long")
    id_columns = (
        file_id.alias("file_id"),
        file_name,
        _normalize_file_path("_metadata.file_path"),
    )

    small_files = spark.read.text(path, wholetext=True).filter(
        file_size <= whole_file_bytes
    )
    lines = _number_lines(
        small_files.select(*id_columns, F.col("value").alias("csv_text"))
    )
    large_file_lines = spark.read.text(path, lineSep="\n").filter(
        file_size > whole_file_bytes
    )
    return (
        lines
        if large_file_lines.isEmpty()
        else lines.unionByName(_number_split_lines(large_file_lines, id_columns))
    )


def describe_exports(files: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return `files` with `file_path`, `file_name` and `size` added, plus a list of their paths.

    `files` needs a `uri` column and should be small, as it is collected to the driver. Glob
    characters in the listed paths are escaped so that Spark readers treat them literally.
    """
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(row.uri)) for row in files.collect()
    ]
    binary_files = files.sparkSession.read.format("binaryFile").load(paths)
    sizes = binary_files.select(
        _normalize_file_path("_metadata.file_path"), F.col("length").alias("size")
    )
    named_files = files.select(
        "*",
        _normalize_file_path("uri"),
        _decode_file_name(F.substring_index("uri", "/", -1)),
    )
    # The scan skips empty files, so default their size to 0.
    return named_files.join(sizes, "file_path", "left").fillna({"size": 0}), paths


def parse_files(
    files: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse file contents in `csv_text` like `read_exports`. The other columns identify the file.

    Lines from large files are repartitioned so that they are parsed in parallel.
    """
    is_large = F.octet_length("csv_text") > whole_file_bytes
    large_file_lines = _number_lines(files.filter(is_large)).repartition("line_no")
    return parse_lines(
        _number_lines(files.filter(~is_large)).unionByName(large_file_lines)
    )


def get_accepted_readings(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed readings, with additional CSV columns in the `extras` map."""
    return lines.filter(F.isnull("reason")).drop(*_REJECT_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, each with the first applicable `reason`."""
    return lines.filter(F.isnotnull("reason")).drop(*_READING_COLUMNS)


def _normalize_file_path(uri: str) -> Column:
    return F.regexp_replace(uri, _EMPTY_AUTHORITY, ":/").alias("file_path")


def _decode_file_name(name: Column | str) -> Column:
    """Decode a percent-encoded file name from Spark, preserving literal plus signs."""
    encoded = F.replace(name, F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")


def _with_header(df: DataFrame, header_line: Column) -> DataFrame:
    with_names = df.withColumn("_names", csv_fields.parse_header(header_line))
    return with_names.withColumn(
        "_places", csv_fields.find_header_indices(F.col("_names"))
    )


def _number_lines(files: DataFrame) -> DataFrame:
    """Explode whole files into lines, each with its 1-based line number and the parsed header."""
    id_columns = files.drop("csv_text").columns
    with_header = _with_header(
        files, F.regexp_extract("csv_text", r"\A([^\n]*?)\r?\n", 1)
    )
    lines = F.posexplode(F.split("csv_text", r"\r?\n")).alias("line_no", "raw_line")
    numbered_lines = with_header.select(*id_columns, "_names", "_places", lines)
    return numbered_lines.withColumn("line_no", F.col("line_no").cast("long") + 1)


def _number_split_lines(lines: DataFrame, id_columns: tuple[Column, ...]) -> DataFrame:
    """Add per-file line numbers and the parsed header to lines read in separate blocks."""
    indexed_lines = lines.select(
        *id_columns,
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    # IDs are consecutive per block but nondeterministic. Materialize so both consumers agree.
    indexed_lines = materialize(indexed_lines, "csv-lines")
    block_stats = indexed_lines.groupBy("file_path", "_block", "_size").agg(
        F.count("*").alias("_lines"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
        F.max("_id").alias("_last_id"),
        F.min_by("value", "_id").alias("_first_line"),
    )
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("_block")
    # Counting one line feed per line overcounts by one byte if the file has no trailing newline.
    # The reader may also have stripped a three-byte byte order mark (BOM).
    lacks_trailing_newline = (F.sum("_bytes").over(file_window) - F.col("_size")).isin(
        1, -2
    )
    block_offsets = block_stats.select(
        "file_path",
        "_block",
        (F.sum("_lines").over(running_window) - F.col("_last_id")).alias("_shift"),
        _strip_carriage_return(F.first("_first_line").over(running_window)).alias(
            "_header"
        ),
        F.when(lacks_trailing_newline, F.sum("_lines").over(file_window)).alias(
            "_open_line"
        ),
    )
    joined = lookup(
        indexed_lines,
        _with_header(block_offsets, F.col("_header")),
        ["file_path", "_block"],
        "inner",
    )
    line_no = F.col("_id") + F.col("_shift")
    line = F.col("value")
    raw_line = F.when(line_no == F.col("_open_line"), line).otherwise(
        _strip_carriage_return(line)
    )
    return joined.select(
        *("file_id", "file_name", "file_path", "_names", "_places"),
        line_no.alias("line_no"),
        raw_line.alias("raw_line"),
    )


def _strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines with header metadata into `LINE_SCHEMA` rows, keeping ID columns."""
    fields = F.col("_fields")
    header_names = F.col("_names")
    header_indices = F.col("_places")
    raw_values = {
        name: csv_fields.null_if_missing(F.get(fields, header_indices[index]))
        for index, name in enumerate(("_time", "unit", "_run", "_load"))
    }
    typed_values = {
        "local_time": csv_fields.parse_time(F.col("_time")),
        "run_number": csv_fields.parse_integer(F.col("_run")),
        "mwsel": csv_fields.parse_number(F.col("_load")),
    }
    reason = (
        F.when(F.array_min(header_indices) < 0, "bad_header")
        .when(fields.isNull() | (F.size(fields) != F.size(header_names)), "bad_fields")
        .when(F.isnotnull("_time") & F.isnull("local_time"), "bad_time")
        .when(F.isnotnull("_run") & F.isnull("run_number"), "bad_run")
        .when(F.isnotnull("_load") & F.isnull("mwsel"), "bad_load")
    )
    parsed = (
        lines.filter((F.col("line_no") > 1) & (F.col("raw_line") != ""))
        .withColumn("_fields", csv_fields.split_fields(F.col("raw_line")))
        .withColumns(raw_values)
        .withColumns(typed_values)
        .withColumn("reason", reason)
    )
    reading_columns = {
        **{name: F.col(name) for name in _READING_COLUMNS},
        "mwsel": finite_or_null("mwsel"),
        "extras": csv_fields.extract_extra_fields(fields, header_names, header_indices),
    }
    result_struct = F.struct(
        *(
            F.when(F.isnull("reason"), value).alias(name)
            for name, value in reading_columns.items()
        ),
        "reason",
        F.when(F.isnotnull("reason"), F.col("raw_line")).alias("raw_line"),
    ).cast(f"struct<{LINE_SCHEMA}>")
    # `inline` blocks predicate pushdown, so later filters on these columns do not reparse the line.
    id_columns = lines.drop("_names", "_places", "raw_line").columns
    return parsed.select(*id_columns, F.inline(F.array(result_struct)))
