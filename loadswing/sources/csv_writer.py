"""Write readings as CSV exports and extract archived exports to a directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadswing.functions.csv_fields import HEADER_NAMES
from loadswing.functions.values import finite_or_null, quoted
from loadswing.sources.files import make_folder

# Escape quotes by doubling them and preserve whitespace, to match the plants' own exports.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(readings: DataFrame, output: str) -> str:
    """Overwrite `csv_export` under `output` with CSV files with headers, and return its path.

    Each reading is one line, with any extra columns after the four standard ones. Nulls, empty
    strings and non-finite numbers become empty fields, and line breaks in strings become spaces.
    """
    fields_by_header = _layout(readings.schema)
    path = f"{output}/csv_export"
    formatted_df = readings.select(
        *(
            _format_csv_field(field).alias(name)
            for name, field in fields_by_header.items()
        )
    )
    formatted_df.write.csv(path, mode="overwrite", emptyValue="", **_CSV_OPTIONS)
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_export` with `schema`. Malformed or mismatched data fails."""
    fields_by_header = _layout(schema)
    csv_schema = StructType(
        [StructField(name, field.dataType) for name, field in fields_by_header.items()]
    )
    df = spark.read.csv(
        path, csv_schema, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )
    return df.toDF(*(field.name for field in fields_by_header.values())).select(
        *map(quoted, schema.names)
    )


def unpack_exports(deliveries: DataFrame, folder: str) -> None:
    """Write each archived delivery's `csv_text`, byte for byte, to `<file_id>.csv` in `folder`.

    Spark's writers cannot set file names, so the tasks write through Arrow. Each file is written
    to a temporary path and renamed once complete, which makes task retries idempotent.
    """
    folder_uri = re.sub(r"\As3a:", "s3:", make_folder(deliveries.sparkSession, folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for file_id, text in zip(
                batch["file_id"].to_pylist(), batch["csv_text"].fill_null("")
            ):
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{file_id}.csv")
            yield batch.select(["file_id"])

    written_ids = deliveries.select("file_id", "csv_text").mapInArrow(
        write_files, "file_id bigint"
    )
    written_ids.write.format("noop").mode("append").save()


def _layout(schema: StructType) -> dict[str, StructField]:
    """Map CSV header names to the fields of `schema`, in file column order."""
    standard_fields = {header: schema[name] for header, name in HEADER_NAMES.items()}
    return standard_fields | {
        field.name: field for field in schema if field not in standard_fields.values()
    }


def _format_csv_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, TimestampNTZType):
        return value.cast("string")
    if isinstance(field.dataType, DoubleType):
        return finite_or_null(value)
    if isinstance(field.dataType, StringType):
        return F.translate(value, "\r\n", "  ")
    return value
